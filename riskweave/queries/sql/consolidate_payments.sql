-- Lateness and shortfall of each instalment.
SELECT sk_id_prev,
       number AS num_instalment_number,
       payer AS sk_id_curr,
       version AS inst_version,
       due_on AS due_date,
       settled_on AS actual_paid_date,
       started_on AS first_paid_date,
       required::DOUBLE AS required_amount,
       paid::DOUBLE AS actual_paid_amount,
       delay AS days_past_due,
       0 - delay AS days_before_due,
       (paid - required)::DOUBLE AS payment_difference,
       if(required <> 0, paid / required, NULL) AS payment_ratio
FROM {exact_instalments}
