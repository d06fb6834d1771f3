-- What was due against what was paid on each loan.
SELECT sk_id_prev,
       count(number) AS inst_total_installments,
       sum(required)::DOUBLE AS inst_total_required_amount,
       sum(paid)::DOUBLE AS inst_total_paid_amount,
       (sum(required) - sum(paid))::DOUBLE AS inst_total_amount_outstanding,
       max(paid - required)::DOUBLE AS inst_max_payment_difference,
       min(paid - required)::DOUBLE AS inst_min_payment_difference,
       avg(paid / nullif(required, 0)) AS inst_avg_payment_ratio,
       count(*) FILTER (paid < required) AS inst_num_underpayments,
       count(*) FILTER (paid = required) AS inst_num_exact_payments,
       count(*) FILTER (paid > required) AS inst_num_overpayments
FROM {exact_instalments}
GROUP BY ALL
