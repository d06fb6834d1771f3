-- Span, status counts and penalties of each external loan.
SELECT sk_id_bureau,
       count(level) AS bb_record_count,
       min(month) AS bb_earliest_mon,
       max(month) AS bb_latest_mon,
       bb_latest_mon - bb_earliest_mon + 1 AS bb_history_span_mon,
       count_if((status = 'C') IS TRUE)::BIGINT AS bb_no_mon_closed,
       count_if((status = 'X') IS TRUE)::BIGINT AS bb_no_mon_unknown,
       count_if((status = '0') IS TRUE)::BIGINT AS bb_no_mon_clean,
       count_if(level >= 1)::BIGINT AS bb_no_mon_in_dpd,
       count_if(level >= 2)::BIGINT AS bb_no_mon_in_dpd_30_plus,
       count_if(level >= 5)::BIGINT AS bb_no_mon_written_off_or_severe,
       count_if(level >= 1 AND (month >= -5) IS TRUE)::BIGINT AS bb_no_mon_in_dpd_last_6m,
       count_if(level >= 1 AND (month >= -11) IS TRUE)::BIGINT AS bb_no_mon_in_dpd_last_12m,
       max(level) AS bb_max_dpd,
       sum(cost) AS bb_dpd_penalty_sum,
       sum(decayed_cost) AS bb_recency_dpd_penalty_sum
FROM {graded_bureau_months}
GROUP BY sk_id_bureau
