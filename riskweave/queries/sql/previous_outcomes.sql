-- Each applicant's approvals and rejections, and the outcome of their most recent application.
SELECT sk_id_curr,
       count(sk_id_prev) AS pa_total_prev_apps,
       count_if(approved)::BIGINT AS pa_count_approved,
       count_if(rejected)::BIGINT AS pa_count_rejected,
       count(*) FILTER (amt_down_payment > 0) AS pa_count_down_payments,
       pa_count_approved / pa_total_prev_apps AS pa_approval_ratio,
       last(name_contract_status ORDER BY days_decision, sk_id_prev)
           FILTER (dated AND name_contract_status IS NOT NULL) AS pa_most_recent_app_status,
       last(rejected::INTEGER ORDER BY days_decision, sk_id_prev)
           FILTER (dated) AS pa_most_recent_app_was_rejected
FROM (SELECT *,
             days_decision IS NOT NULL AS dated,
             (name_contract_status = 'Approved') IS TRUE AS approved,
             (code_reject_reason <> 'XAP') IS TRUE AS rejected
      FROM previous_application)
GROUP BY sk_id_curr
