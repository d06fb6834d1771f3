-- How late or early each loan's instalments were settled.
SELECT sk_id_prev,
       count(*) FILTER (delay > 0) AS inst_num_late_payments,
       count(delay) - inst_num_late_payments AS inst_num_on_time_or_early_payments,
       greatest(max(delay), 0) AS inst_max_days_late,
       sum(greatest(delay, 0)) AS inst_total_days_late,
       greatest(0 - min(delay), 0) AS inst_max_days_early,
       avg(greatest(0 - delay, 0)) AS inst_avg_days_early
FROM {exact_instalments}
GROUP BY sk_id_prev
