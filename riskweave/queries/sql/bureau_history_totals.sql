-- Length and status counts of each applicant's monthly history, taken straight from its rows.
WITH months AS (
    SELECT *,
           row_number() OVER loan = 1 AS stands_for_loan,
           max(month) OVER loan - min(month) OVER loan + 1 AS loan_span
    FROM bureau JOIN {graded_bureau_months} USING (sk_id_bureau)
    WINDOW loan AS (PARTITION BY sk_id_bureau)
), totals AS (
    SELECT sk_id_curr,
           count(*) AS bb_total_months_tracked,
           count(*) / count(DISTINCT sk_id_bureau) AS bb_avg_months_tracked,
           min(month) AS bb_oldest_balance_month,
           max(month) AS bb_most_recent_balance_month,
           max(loan_span) AS bb_longest_history_span,
           avg(loan_span) FILTER (stands_for_loan) AS bb_avg_history_span,
           count(*) FILTER (status = 'C') AS bb_total_mon_closed,
           count(*) FILTER (status = 'X') AS bb_total_mon_unknown,
           count(*) FILTER (status = '0') AS bb_total_mon_clean,
           count(*) FILTER (level >= 1) AS bb_total_mon_in_dpd,
           count(*) FILTER (level >= 2) AS bb_total_mon_in_dpd_30_plus,
           count(*) FILTER (level >= 1 AND month >= -5) AS bb_total_mon_in_dpd_last_6m,
           count(*) FILTER (level >= 1 AND month >= -11) AS bb_total_mon_in_dpd_last_12m,
           count(*) FILTER (level = 5) AS bb_total_mon_severe_default
    FROM months
    GROUP BY ALL
)
SELECT * FROM (SELECT DISTINCT sk_id_curr FROM bureau) LEFT JOIN totals USING (sk_id_curr)
