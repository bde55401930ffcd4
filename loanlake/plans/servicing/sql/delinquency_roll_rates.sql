WITH closings AS {{_month_closings}},
states AS (
    SELECT
        loan_id, month,
        CASE WHEN mba IN ('Current', '1-29', '30-59', '60-89', '90-119', '120+', 'REO')
            THEN mba ELSE 'Other' END AS bucket
    FROM {{_loan_days}} JOIN closings USING (file_date)
),
moves AS (
    SELECT
        a.month AS from_month, a.bucket AS from_bucket, coalesce(b.bucket, 'Exited') AS to_bucket,
        count(*) AS loan_count
    FROM states a
    LEFT JOIN states b ON b.loan_id = a.loan_id AND b.month = a.month + INTERVAL 1 MONTH
    WHERE a.month + INTERVAL 1 MONTH IN (SELECT month FROM closings)
    GROUP BY ALL
)
SELECT *, loan_count / sum(loan_count) OVER (PARTITION BY from_month, from_bucket) AS roll_rate
FROM moves
