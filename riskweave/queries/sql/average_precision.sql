-- Average precision of each external score: the mean precision at the defaults' own risks.
SELECT scored.score_name,
       count(risk) AS scored_rows,
       count(risk) FILTER (target = 1) AS defaults,
       avg(precision) FILTER (target = 1) AS average_precision
FROM {external_risks} AS scored
LEFT JOIN {pr_curve} AS curve ON scored.score_name = curve.score_name AND risk = threshold
GROUP BY ALL
