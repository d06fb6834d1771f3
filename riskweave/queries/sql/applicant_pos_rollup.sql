-- Each applicant's shop and cash loan features, taken straight from the snapshots.
SELECT loan.sk_id_curr,
       max(sk_dpd) AS pos_global_worst_dpd,
       sum(sk_dpd)::BIGINT AS pos_global_sum_dpd,
       max(loan_tiers)::BIGINT AS pos_global_worst_severity_score,
       sum(recency)::BIGINT AS pos_global_recency_penalty_score,
       bool_or(recency >= 2)::INTEGER AS pos_any_past_due_last_12m,
       bool_or(changes)::INTEGER AS pos_any_term_change_ever
FROM previous_application AS loan
LEFT JOIN (SELECT *, sum(tier) OVER (PARTITION BY sk_id_prev) AS loan_tiers
           FROM {graded_pos_snapshots}) USING (sk_id_prev)
GROUP BY ALL
