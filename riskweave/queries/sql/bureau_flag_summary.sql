-- Whether, and on how many external loans, each applicant shows each warning sign.
WITH loans_with AS (
    SELECT sk_id_curr,
           count(DISTINCT sk_id_bureau) FILTER (amt_credit_sum_debt > 0) AS debt,
           count(DISTINCT sk_id_bureau)
               FILTER (credit_day_overdue > 0 OR amt_credit_sum_overdue > 0) AS overdue,
           count(DISTINCT sk_id_bureau) FILTER (level >= 1) AS arrears,
           count(DISTINCT sk_id_bureau) FILTER (status = 'C') AS closed,
           count(DISTINCT sk_id_bureau) FILTER (status = 'X') AS unreported,
           count(DISTINCT sk_id_bureau) FILTER (level = 5) AS severe,
           count(DISTINCT sk_id_bureau) FILTER (level >= 0) AS months
    FROM bureau LEFT JOIN {graded_bureau_months} USING (sk_id_bureau)
    GROUP BY ALL
)
SELECT sk_id_curr,
       (debt > 0)::INTEGER AS b_any_current_debt,
       debt AS b_count_loans_with_debt,
       (overdue > 0)::INTEGER AS b_any_currently_overdue,
       overdue AS b_count_loans_currently_overdue,
       (arrears > 0)::INTEGER AS bb_any_historical_dpd,
       arrears AS bb_count_loans_with_historical_dpd,
       (closed > 0)::INTEGER AS bb_any_closed_history,
       (unreported > 0)::INTEGER AS bb_any_unknown_history,
       (severe > 0)::INTEGER AS bb_any_severe_default,
       severe AS bb_count_loans_severe_default,
       (months > 0)::INTEGER AS bb_any_balance_history_available
FROM loans_with
