-- Each applicant's repayment features, taken straight from the instalments.
SELECT sk_id_curr,
       sum(if(number IS NULL, 0, 1) * sign(payments))::BIGINT AS inst_global_total_installments,
       sum(paid) / nullif(sum(required), 0) AS inst_global_payment_ratio,
       (sum(required) - sum(paid) FILTER (loan_has_dues))::DOUBLE AS inst_global_total_outstanding,
       sum(if(delay > 0, 1, 0) * sign(payments))::BIGINT AS inst_global_total_late_payments,
       sum(if(paid < required, 1, 0) * sign(payments))::BIGINT AS inst_global_total_underpayments,
       max(greatest(delay, 0) * sign(payments)) AS inst_global_worst_days_late,
       avg(delay) FILTER (delay > 0) AS inst_global_avg_days_late,
       max(loan_changes)::BIGINT AS inst_global_max_version_changes
FROM previous_application
LEFT JOIN (SELECT *,
                  count(required) OVER loan > 0 AS loan_has_dues,
                  count_if(changes) OVER loan AS loan_changes
           FROM {exact_instalments}
           WINDOW loan AS (PARTITION BY sk_id_prev)) USING (sk_id_prev)
GROUP BY ALL
