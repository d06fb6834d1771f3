-- One row per labelled applicant and external score, with 1 minus the score as the risk.
SELECT score_name, 1 - score AS risk, target
FROM application_train
UNPIVOT INCLUDE NULLS (score FOR score_name IN (ext_source_1, ext_source_2, ext_source_3))
