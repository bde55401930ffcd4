SELECT
    try_strptime(left(date_text, 7) || '20' || right(date_text, 2), '%d-%b-%Y')::DATE AS rate_date,
    max(rate_text::DOUBLE) AS rate
FROM fx_rates
WHERE regexp_full_match(date_text, '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
    AND regexp_full_match(rate_text, '-?[0-9]+(\.[0-9]+)?')
    AND rate_date IS NOT NULL
GROUP BY 1
