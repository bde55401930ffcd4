SELECT file_id, file_path, 'Elm/' || file_name AS target_path, size_bytes
FROM {{_named_files}}
WHERE bucket_name = 'remote' AND is_current AND starts_with(file_name, 'Elm_')
    AND updated_at >= TIMESTAMP '2024-06-24 12:00:00'
    AND 'Elm/' || file_name NOT IN (SELECT file_path FROM stored_files WHERE bucket_name = 'landing')
