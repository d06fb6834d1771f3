-- Each applicant's card features, taken straight from the statements.
SELECT card.sk_id_curr,
       max(utilisation) AS cc_global_max_utilization,
       bool_or(draws > 0)::INTEGER AS cc_any_atm_draw_ever,
       max(sk_dpd) AS cc_global_worst_dpd,
       max(card_penalty)::BIGINT AS cc_global_worst_dpd_penalty,
       sum(fee) AS cc_global_total_late_costs,
       bool_or(charged)::INTEGER AS cc_any_late_fees_ever,
       sum(spent) AS cc_global_total_spent,
       sum(spent) / nullif(sum(amt_payment_total_current), 0) AS cc_global_spend_to_repay_ratio
FROM previous_application AS card
LEFT JOIN (SELECT *,
                  ifnull(amt_drawings_current, 0) AS spent,
                  sum(penalty) OVER (PARTITION BY sk_id_prev) AS card_penalty
           FROM {graded_card_statements}) USING (sk_id_prev)
GROUP BY ALL
