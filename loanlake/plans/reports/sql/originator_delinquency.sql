SELECT
    *,
    100 * serious_upb / nullif(upb, 0) AS serious_pct,
    rank() OVER (PARTITION BY file_date ORDER BY serious_count DESC)::INTEGER AS count_rank
FROM (
    SELECT
        file_date, originator, count(*) AS loan_count, sum(balance) AS upb,
        count(*) FILTER (is_serious) AS serious_count, sum(if(is_serious, balance, 0)) AS serious_upb
    FROM {{_tracker_rows}}
    WHERE originator IS NOT NULL
    GROUP BY 1, 2
)
