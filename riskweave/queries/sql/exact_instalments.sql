-- One row per instalment with decimal amounts, and whether the next one changes version.
SELECT *,
       settled_on - due_on AS delay,
       (version <> lead(version) OVER (PARTITION BY sk_id_prev ORDER BY number)) IS TRUE AS changes
FROM (SELECT sk_id_prev,
             num_instalment_number AS number,
             max(sk_id_curr) AS payer,
             count(*) AS payments,
             max(num_instalment_version) AS version,
             max(days_instalment) AS due_on,
             min(days_entry_payment) AS started_on,
             max(days_entry_payment) AS settled_on,
             max(amt_instalment::VARCHAR::DECIMAL(28, 4)) AS required,
             sum(ifnull(amt_payment, 0)::VARCHAR::DECIMAL(28, 4)) AS paid
      FROM installments_payments
      GROUP BY ALL)
