WITH {{conversion}}
SELECT *, converted / assigned AS conversion_rate FROM conversion
