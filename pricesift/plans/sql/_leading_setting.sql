-- Per log and parameter, the first setting of the given table among those that tie with the highest mean.
SELECT log_id, param, min(setting) AS setting, min_by(mean_top3, setting) AS mean
FROM (SELECT * FROM {{argument}} QUALIFY max(mean_top3) OVER (PARTITION BY log_id, param) - mean_top3 < 1e-12)
GROUP BY log_id, param
