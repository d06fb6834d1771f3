-- How bad and how recent each current applicant's arrears on external loans are.
SELECT source,
       sk_id_curr,
       nullif(count(DISTINCT sk_id_bureau), 0) AS b_total_loans,
       max(level) AS bb_worst_dpd_level_ever,
       sum(sign(level) * ((month >= -11) IS TRUE)::INTEGER)::BIGINT AS bb_total_mon_in_dpd_last_12m,
       sum(decayed_cost) AS bb_total_recent_penalty_score
FROM {current_applicants}
LEFT JOIN bureau USING (sk_id_curr)
LEFT JOIN {graded_bureau_months} USING (sk_id_bureau)
GROUP BY ALL
