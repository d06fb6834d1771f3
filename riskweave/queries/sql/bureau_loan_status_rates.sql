-- Shares and flags of each external loan, taken straight from its monthly rows.
WITH months AS (
    SELECT *, nullif(count(level) OVER (PARTITION BY sk_id_bureau), 0) AS n
    FROM bureau LEFT JOIN {graded_bureau_months} USING (sk_id_bureau)
)
SELECT sk_id_bureau,
       count(*) FILTER (level >= 1) / n AS bb_frac_mon_in_dpd,
       count(*) FILTER (level >= 2) / n AS bb_frac_mon_in_dpd_30_plus,
       count(*) FILTER (level >= 1 AND month >= -5) / if(n > 6, 6, n)
           AS bb_frac_mon_in_dpd_last_6m,
       count(*) FILTER (level >= 1 AND month >= -11) / if(n > 12, 12, n)
           AS bb_frac_mon_in_dpd_last_12m,
       count(*) FILTER (status = '0') / n AS bb_frac_mon_clean,
       count(*) FILTER (status = 'X') / n AS bb_frac_mon_unknown,
       count(*) FILTER (status = 'C') / n AS bb_frac_mon_closed,
       (bool_or(level >= 1) IS TRUE)::INTEGER AS bb_has_historical_dpd,
       (bool_or(status = 'C') IS TRUE)::INTEGER AS bb_has_closed,
       (bool_or(status = 'X') IS TRUE)::INTEGER AS bb_has_unknown,
       (bool_or(level = 5) IS TRUE)::INTEGER AS bb_has_written_off_or_severe,
       (n IS NOT NULL)::INTEGER AS bb_has_any_balance_history
FROM months
GROUP BY sk_id_bureau, n
