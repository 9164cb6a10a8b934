-- A member of the JSON object "doc", if it is an integer within 64 bits.
SELECT CASE WHEN json_type(doc, '{{argument}}') LIKE '%BIGINT' THEN try_cast(doc ->> '{{argument}}' AS BIGINT) END
