SELECT feature,
       count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (isnan(value)) AS nan_count,
       count(*) FILTER (isinf(value)) AS infinite_count,
       count(usable) AS finite_count,
       avg(usable) AS mean_value, stddev_samp(usable) AS std_value, min(usable) AS min_value,
       quantile_cont(usable, 0.25) AS p25, quantile_cont(usable, 0.5) AS p50, quantile_cont(usable, 0.75) AS p75,
       max(usable) AS max_value
FROM (
    SELECT *, CASE WHEN isfinite(value) THEN value END AS usable
    FROM (
        SELECT unnest(['value_clean', 'depth', 'css_len', 'has_currency']) AS feature,
               unnest([value_clean, depth, css_len, has_currency]) AS value
        FROM training_rows
    )
)
GROUP BY feature
