-- Repayment term of each shop or cash loan, and its changes.
SELECT sk_id_prev,
       max(term) AS pos_cnt_instalment_max,
       avg(term) AS pos_cnt_instalment_mean,
       count_if(changes)::BIGINT AS pos_count_term_change,
       bool_or(changes)::INTEGER AS pos_flag_term_ever_changed
FROM {graded_pos_snapshots}
GROUP BY ALL
