SELECT
    file_date, mba, count(*) AS loan_count, sum(balance) AS upb,
    100 * sum(balance) / nullif(sum(sum(balance)) OVER (PARTITION BY file_date), 0) AS pct_of_upb,
    file_date = max(file_date) OVER (PARTITION BY date_trunc('month', file_date)) AS is_month_last
FROM {{_tracker_rows}}
WHERE mba IS NOT NULL
GROUP BY file_date, mba
