SELECT
    feed, check_set, buffer_days,
    coalesce(regexp_extract(latest_path, '[^/]*$'), 'No files found') AS latest_file,
    coalesce(strftime(latest_at, '%Y-%m-%d'), 'N/A') AS last_modified
FROM {{stream_feed_freshness}} JOIN feed_registry USING (feed)
WHERE freshness <> 'fresh'
