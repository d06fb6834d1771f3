-- The code of every category value in the training applications, in first-seen order.
SELECT feature,
       value,
       (rank() OVER (PARTITION BY feature ORDER BY min(sk_id_curr)) - 1)::INTEGER AS code,
       min(sk_id_curr) AS first_sk_id_curr,
       count(*) AS row_count
FROM {category_cells}
WHERE source = 'train' AND value IS NOT NULL
GROUP BY feature, value
