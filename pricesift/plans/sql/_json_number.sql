-- A member of the JSON object "doc", if it is a finite number.
SELECT number FROM (SELECT try_cast(doc ->> '{{argument}}' AS DOUBLE) AS number)
WHERE json_type(doc, '{{argument}}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(number)
