-- Worst and total arrears penalties over each applicant's external loans.
SELECT sk_id_curr,
       max(level) AS bb_worst_dpd_level_ever,
       max(loan_cost) AS bb_worst_dpd_penalty_score,
       sum(cost) AS bb_total_dpd_penalty_score,
       max(loan_decayed_cost) AS bb_worst_recent_penalty_score,
       sum(decayed_cost) AS bb_total_recent_penalty_score
FROM (SELECT *, sum(cost) OVER loan AS loan_cost, sum(decayed_cost) OVER loan AS loan_decayed_cost
      FROM bureau LEFT JOIN {graded_bureau_months} USING (sk_id_bureau)
      WINDOW loan AS (PARTITION BY sk_id_bureau))
GROUP BY ALL
