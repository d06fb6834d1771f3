-- Precision and recall at every cut-off of each external score.
SELECT DISTINCT
       score_name,
       count(*) OVER at_least AS flagged_rows,
       risk AS threshold,
       (sum(target) OVER at_least)::BIGINT AS true_positives,
       true_positives / flagged_rows AS precision,
       true_positives / nullif(sum(target) OVER (PARTITION BY score_name), 0) AS recall
FROM {external_risks}
WHERE risk IS NOT NULL
WINDOW at_least AS (PARTITION BY score_name ORDER BY risk DESC)
