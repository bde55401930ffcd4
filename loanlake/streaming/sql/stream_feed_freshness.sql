SELECT
    feed,
    count(file_id) AS file_count,
    max(updated_at) AS latest_at,
    first(file_path ORDER BY updated_at DESC, file_path) AS latest_path,
    CASE
        WHEN file_count = 0 THEN 'missing'
        WHEN latest_at::DATE < DATE '2024-07-01' - buffer_days THEN 'stale'
        ELSE 'fresh'
    END AS freshness
FROM feed_registry
LEFT JOIN stored_files f ON f.bucket_name = watch_bucket AND starts_with(file_path, watch_prefix)
GROUP BY feed, buffer_days
