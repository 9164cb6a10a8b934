-- Whether value_clean matches the given price under match_rule.
SELECT coalesce(isfinite(value_clean) AND isfinite({{argument}}) AND CASE match_rule
    WHEN 'exact' THEN value_clean = {{argument}}
    WHEN 'strict' THEN abs(value_clean - {{argument}}) < 0.01::DOUBLE
    ELSE abs(value_clean - {{argument}}) <= 0.01::DOUBLE + 0.00001::DOUBLE * abs({{argument}})
END, false)
