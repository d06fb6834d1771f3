-- Severity and recency of each shop or cash loan's arrears.
SELECT sk_id_prev,
       max(sk_dpd) AS pos_loan_max_dpd,
       sum(sk_dpd)::BIGINT AS pos_loan_sum_dpd,
       max(sk_dpd_def) AS pos_loan_max_dpd_def,
       sum(tier)::BIGINT AS pos_loan_dpd_severity_score,
       bool_or(recency >= 2)::INTEGER AS pos_past_due_last_12m_flag,
       sum(recency)::BIGINT AS pos_loan_dpd_recency_penalty_score
FROM {graded_pos_snapshots}
GROUP BY ALL
