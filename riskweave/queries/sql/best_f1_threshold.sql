-- The cut-off of each external score with the greatest F1, the lowest on ties.
SELECT DISTINCT ON (score_name)
       score_name,
       threshold,
       2 * precision * recall / (precision + recall + 1e-9) AS best_f1,
       precision,
       recall,
       flagged_rows,
       true_positives
FROM (SELECT DISTINCT score_name FROM {external_risks})
LEFT JOIN (SELECT * FROM {pr_curve} WHERE recall IS NOT NULL) USING (score_name)
ORDER BY best_f1 DESC, threshold
