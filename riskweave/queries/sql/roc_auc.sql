-- ROC AUC of each external score, from the rank sum of the defaults.
SELECT score_name,
       count(risk) FILTER (target = 1) AS defaults,
       count(risk) FILTER (target = 0) AS non_defaults,
       (sum(mid_rank) FILTER (target = 1 AND risk IS NOT NULL) - defaults * (defaults + 1) / 2)
           / nullif(defaults * non_defaults, 0) AS roc_auc
FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
      FROM {external_risks}
      WINDOW rising AS (PARTITION BY score_name ORDER BY risk))
GROUP BY score_name
