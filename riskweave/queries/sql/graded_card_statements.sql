-- Every card statement with its penalty, costs and use, and the step to the next one's limit.
SELECT *,
       months_balance AS month,
       name_contract_status AS status,
       amt_credit_limit_actual AS credit_limit,
       ifnull(cnt_drawings_atm_current, 0) AS draws,
       if(sk_dpd < 0, 1, least(ceil(sk_dpd / 30), 5))::INTEGER AS penalty,
       if(credit_limit > 0, amt_balance / credit_limit, 0) AS utilisation,
       greatest(0, amt_recivable - amt_receivable_principal) AS interest,
       greatest(0, amt_total_receivable - amt_recivable) AS fee,
       (fee > 0 OR sk_dpd_def > 0) IS TRUE AS charged,
       ifnull(lead(credit_limit) OVER card - credit_limit, 0) AS limit_step
FROM credit_card_balance
WINDOW card AS (PARTITION BY sk_id_prev ORDER BY months_balance, amt_credit_limit_actual)
