WITH paths AS (
    SELECT
        directory,
        updated_at::DATE - ((isodow(updated_at) + 3) % 7)::INTEGER AS week_start,
        file_path,
        file_path ILIKE '%YTD PRODUCTION%' AS is_trigger,
        min(updated_at) AS landed_at
    FROM {{_named_files}}
    WHERE file_path LIKE 'merchant-raw/%'
    GROUP BY ALL
)
SELECT
    directory, week_start, count(*) AS file_count, bool_or(is_trigger) AS has_trigger,
    min(landed_at) FILTER (is_complete) AS released_at
FROM (
    SELECT *, count(*) OVER so_far >= 4 AND bool_or(is_trigger) OVER so_far AS is_complete
    FROM paths
    WINDOW so_far AS (PARTITION BY directory, week_start ORDER BY landed_at)
)
GROUP BY 1, 2
