-- History length and latest known values of each shop or cash loan.
SELECT sk_id_prev,
       max(sk_id_curr) AS sk_id_curr,
       count(sk_id_prev) AS pos_cash_total_records,
       min(month) AS pos_cash_months_balance_min,
       max(month) AS pos_cash_months_balance_max,
       last(status ORDER BY month, status)
           FILTER (month IS NOT NULL AND status IS NOT NULL) AS pos_latest_contract_status,
       last(remaining ORDER BY month, remaining)
           FILTER (month IS NOT NULL AND remaining IS NOT NULL) AS pos_latest_instalments_future
FROM {graded_pos_snapshots}
GROUP BY sk_id_prev
