-- Limit, limit changes and peak use of each card.
SELECT sk_id_prev,
       avg(credit_limit) AS cc_avg_limit,
       max(credit_limit) AS cc_max_limit,
       count_if(limit_step <> 0)::BIGINT AS cc_num_limit_changes,
       bool_or(limit_step <> 0)::INTEGER AS cc_flag_limit_change_ever,
       bool_or(limit_step > 0)::INTEGER AS cc_flag_limit_increase_ever,
       max(utilisation) AS cc_max_utilization
FROM {graded_card_statements}
GROUP BY ALL
