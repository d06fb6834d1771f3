-- Orphans, childless parents, repeats, skew and wrong owners of each child table.
WITH children AS (
    SELECT 'bureau' AS child_table, sk_id_curr AS link, NULL AS owner, to_json(t) AS whole_row
    FROM bureau AS t
    UNION ALL SELECT 'previous_application', sk_id_curr, NULL, to_json(t)
    FROM previous_application t
    UNION ALL SELECT 'bureau_balance', sk_id_bureau, NULL, to_json(t) FROM bureau_balance t
    UNION ALL SELECT 'pos_cash_balance', sk_id_prev, sk_id_curr, to_json(t) FROM pos_cash_balance t
    UNION ALL SELECT 'installments_payments', sk_id_prev, sk_id_curr, to_json(t)
    FROM installments_payments t
    UNION ALL SELECT 'credit_card_balance', sk_id_prev, sk_id_curr, to_json(t)
    FROM credit_card_balance t
), parents AS (
    SELECT unnest(['bureau', 'previous_application']) AS child_table,
           sk_id_curr AS link,
           sk_id_curr AS true_owner
    FROM {current_applicants}
    UNION SELECT 'bureau_balance', sk_id_bureau, sk_id_curr FROM bureau
    UNION SELECT unnest(['pos_cash_balance', 'installments_payments', 'credit_card_balance']),
                 sk_id_prev,
                 sk_id_curr
    FROM previous_application
), linked AS (
    SELECT *, count(whole_row) OVER (PARTITION BY child_table, link) AS key_rows
    FROM children FULL JOIN parents USING (child_table, link)
)
SELECT child_table,
       count(whole_row) AS child_rows,
       count(*) - count(true_owner) AS orphan_rows,
       count(*) - count(whole_row) AS childless_parents,
       count(whole_row) - count(DISTINCT whole_row) AS repeated_rows,
       max(key_rows) AS max_rows_per_key,
       if(count(owner) > 0, count(*) FILTER (owner <> true_owner), NULL) AS wrong_owner_rows
FROM linked
GROUP BY ALL
