WITH {{conversion}}
SELECT is_target, printf('%.2f%%', converted / assigned * 100) AS conversion,
    printf('R$%.2f', converted * 10::DOUBLE) AS coupon_cost
FROM conversion
WHERE period = 'campaign'
