-- Every monthly bureau row with its level of arrears and its penalty, plain and decayed by age.
SELECT sk_id_bureau,
       months_balance AS month,
       status,
       coalesce(list_position(['1', '2', '3', '4', '5'], status), 0) AS level,
       [0, 1, 2, 8, 26, 80][level + 1]::DOUBLE AS cost,
       cost / coalesce(nullif(abs(month), 0), 1) AS decayed_cost
FROM bureau_balance
