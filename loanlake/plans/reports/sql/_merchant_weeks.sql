-- The merchant channel's loans by week; a week without any has one row of nulls.
WITH loans AS (
    SELECT *, date_trunc('week', purchase_date)::DATE AS week_start
    FROM purchased_loans WHERE env = 'prod' AND channel = 'Merchant'
)
SELECT *
FROM (
    SELECT unnest(generate_series(min(loans.week_start), max(loans.week_start), INTERVAL 7 DAY))::DATE
    FROM loans
) AS weeks(week_start)
LEFT JOIN loans USING (week_start)
