-- Every shop or cash loan snapshot with its arrears scores, and whether the next one changes term.
SELECT *,
       months_balance AS month,
       name_contract_status AS status,
       cnt_instalment AS term,
       cnt_instalment_future AS remaining,
       if(sk_dpd > 0, least(ceil(sk_dpd / 30), 5), 0)::INTEGER AS tier,
       sign(tier) * if(month >= -6, 3, if(month >= -12, 2, if(month >= -24, 1, 0))) AS recency,
       (term <> lead(term) OVER (PARTITION BY sk_id_prev ORDER BY month, term)) IS TRUE AS changes
FROM pos_cash_balance
