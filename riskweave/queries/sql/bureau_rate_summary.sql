-- Mean and highest monthly status shares over each applicant's external loans.
SELECT sk_id_curr,
       avg(COLUMNS('^bb_(frac_mon_.*)')) AS "bb_avg_\1",
       max(COLUMNS('^bb_(frac_mon_.*)')) AS "bb_max_\1"
FROM bureau JOIN {bureau_loan_status_rates} USING (sk_id_bureau)
GROUP BY sk_id_curr
