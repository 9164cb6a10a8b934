SELECT model_name,
       count(*) FILTER (predicted AND actual) AS tp, count(*) FILTER (predicted AND NOT actual) AS fp,
       count(*) FILTER (NOT predicted AND actual) AS fn, count(*) FILTER (NOT predicted AND NOT actual) AS tn,
       (tp + tn) / count(*) AS accuracy,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
       avg(-ln(CASE WHEN actual THEN limited ELSE 1 - limited END)) AS log_loss
FROM (SELECT *, least(greatest(proba, 0.0000001), 0.9999999) AS limited FROM {{_judged}})
GROUP BY model_name
