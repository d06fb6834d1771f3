-- Statistics across each applicant's three external scores.
SELECT sk_id_curr,
       (3 - count(score))::INTEGER AS ext_sources_null_count,
       avg(score) AS ext_sources_mean,
       min(score) AS ext_sources_min,
       max(score) AS ext_sources_max,
       var_samp(score) AS ext_sources_variance
FROM (SELECT sk_id_curr, unnest([ext_source_1, ext_source_2, ext_source_3]) AS score
      FROM application_train)
GROUP BY ALL
