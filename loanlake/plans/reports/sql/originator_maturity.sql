SELECT *, 100 * upb / nullif(sum(upb) OVER (PARTITION BY originator), 0) AS pct_of_upb
FROM (
    SELECT
        originator,
        CASE
            WHEN maturity_date - file_date > 365 THEN 'later'
            WHEN maturity_date - file_date > 90 THEN 'due_91_365'
            WHEN maturity_date >= file_date THEN 'due_0_90'
            WHEN maturity_date < file_date THEN 'matured'
            ELSE 'unknown'
        END AS band,
        count(*) AS loan_count,
        sum(balance) AS upb
    FROM {{_latest_tracker_rows}}
    WHERE originator IS NOT NULL
    GROUP BY 1, 2
)
