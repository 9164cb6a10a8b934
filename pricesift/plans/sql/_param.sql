-- The last value printed for a key among "pairs".
SELECT [trim(found[strpos(found, ':') + 1:]) FOR found IN pairs IF starts_with(found, $$'{{argument}}'$$)][-1]
