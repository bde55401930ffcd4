SELECT file_id, 'never_announced' AS finding, updated_at AS seen_at
FROM stored_files
WHERE bucket_name IN ('landing', 'dbexport') AND file_path NOT LIKE '%/'
    AND file_id NOT IN (SELECT file_id FROM file_events WHERE event_type = 'OBJECT_FINALIZE')
UNION ALL
SELECT
    file_id,
    CASE WHEN file_id IN (SELECT file_id FROM file_events WHERE event_type = 'OBJECT_DELETE')
        THEN 'deleted' ELSE 'vanished' END,
    min(event_time)
FROM file_events
WHERE event_type = 'OBJECT_FINALIZE' AND file_id NOT IN (SELECT file_id FROM stored_files)
GROUP BY file_id
