-- Cash withdrawals of each card.
SELECT sk_id_prev,
       bool_or(draws > 0)::INTEGER AS cc_flag_atm_draw_ever,
       sum(draws) AS cc_sum_atm_draws,
       sum(draws) / nullif(count(month), 0) AS cc_frac_atm_draws
FROM {graded_card_statements}
GROUP BY ALL
