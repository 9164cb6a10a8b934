-- A member of the JSON object "doc", if it is a string.
SELECT CASE WHEN json_type(doc, '{{argument}}') = 'VARCHAR' THEN doc ->> '{{argument}}' END
