-- The tracker rows that have a tracker day, with null and NaN balances as 0.
SELECT *
FROM (
    SELECT
        *,
        try(make_date(
            CAST(split_part(file_name, '/', 3) AS INTEGER),
            CAST(split_part(file_name, '/', 4) AS INTEGER),
            CAST(split_part(file_name, '/', 5) AS INTEGER)
        )) AS file_date,
        CASE WHEN NOT isnan(upb_actual_ending) THEN upb_actual_ending ELSE 0 END AS balance,
        coalesce(mba IN ('60-89', '90-119', '120+', 'REO'), false) AS is_serious
    FROM payment_status
    WHERE contains(file_name, '.xlsx')
        AND regexp_matches(file_name, '^[^/]*/[^/]*/[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}(/|$)')
)
WHERE year(file_date) > 0
