WITH {{conversion}}
SELECT is_target, assigned, converted AS buyers FROM conversion WHERE period = 'all'
