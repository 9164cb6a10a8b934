SELECT id,
       least(length(html), 1000000)::INT AS html_len,
       len(regexp_extract_all(html, '€|\$|[A-Za-z]{3}'))::INT AS num_currency_tokens,
       len(regexp_extract_all(html, price_pattern))::INT AS num_price_patterns,
       least(length(dom), 1000000)::INT AS dom_len,
       len(regexp_extract_all(dom, price_pattern))::INT AS dom_price_patterns,
       len([piece FOR piece IN string_split(responses, '"') IF piece ILIKE '%price%'])::INT AS xhrs_price_keys,
       coalesce(user_language LIKE 'de%', false)::INT AS lang_de,
       coalesce(user_agent ILIKE '%mobile%', false)::INT AS ua_mobile
FROM (
    SELECT *, coalesce(content_html, '') AS html, coalesce(snapshot_dom, '') AS dom,
           CASE WHEN json_valid(xhrs) THEN json(xhrs)::VARCHAR ELSE '' END AS responses,
           '\p{Nd}{1,3}([.,]\p{Nd}{3})*([.,]\p{Nd}{2})?' AS price_pattern
    FROM raw_data
)
