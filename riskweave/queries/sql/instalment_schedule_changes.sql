-- Changes of schedule version along each loan's instalments.
SELECT sk_id_prev,
       max(payer) AS sk_id_curr,
       (bool_or(version = 0) IS TRUE)::INTEGER AS inst_is_credit_card,
       bool_or(changes)::INTEGER AS inst_has_version_changed,
       count_if(changes)::BIGINT AS inst_num_version_changes,
       max(version) AS inst_max_installment_version
FROM {exact_instalments}
GROUP BY ALL
