SELECT
    run_date,
    run_date - dayofweek(run_date)::INTEGER AS previous_sunday,
    concat(year(previous_sunday), dayofyear(previous_sunday)) AS date_index,
    last_day(run_date) AS month_end,
    concat_ws('/', year(run_date), month(run_date), day(run_date)) AS folder_text,
    monthname(run_date) || ' ' || day(run_date)
        || CASE
            WHEN day(run_date) BETWEEN 11 AND 13 THEN 'th'
            ELSE coalesce(['st', 'nd', 'rd'][day(run_date) % 10], 'th')
        END || ', ' || year(run_date) AS title_text,
    day(run_date) = CASE isodow(date_trunc('month', run_date)) WHEN 6 THEN 3 WHEN 7 THEN 2 ELSE 1 END
        AS is_first_working_day,
    run_date - 7 AS week_from,
    run_date - 3 AS purchases_to,
    run_date - 1 AS risk_to
FROM (SELECT DISTINCT purchase_date AS run_date FROM purchased_loans WHERE purchase_date IS NOT NULL)
