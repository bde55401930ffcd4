SELECT resource_name, file_id, created_at, count(*) OVER (PARTITION BY resource_name) AS live_versions
FROM (
    SELECT resource_name, file_id, min(event_time) FILTER (event_type = 'OBJECT_FINALIZE') AS created_at
    FROM file_events
    GROUP BY 1, 2
    HAVING created_at IS NOT NULL AND NOT bool_or(event_type = 'OBJECT_DELETE')
)
QUALIFY row_number() OVER (PARTITION BY resource_name ORDER BY created_at DESC, file_id DESC) = 1
