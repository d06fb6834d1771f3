-- History span, arrears penalty and latest status of each card.
SELECT sk_id_prev,
       max(sk_id_curr) AS sk_id_curr,
       count(sk_id_prev) AS cc_credit_length_months,
       min(month) AS cc_month_oldest,
       max(month) AS cc_month_most_recent,
       sum(penalty)::BIGINT AS cc_dpd_penalty_score,
       max(sk_dpd) AS cc_max_dpd,
       max(sk_dpd_def) AS cc_max_dpd_def,
       last(status ORDER BY month, status)
           FILTER (month IS NOT NULL AND status IS NOT NULL) AS cc_current_status
FROM {graded_card_statements}
GROUP BY sk_id_prev
