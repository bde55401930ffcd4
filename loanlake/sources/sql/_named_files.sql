-- Stored files with their name and directory, and whether they are their path's latest version.
SELECT
    *,
    regexp_extract(file_path, '[^/]*$') AS file_name,
    regexp_replace(file_path, '/?[^/]*$', '') AS directory,
    row_number() OVER (
        PARTITION BY bucket_name, file_path ORDER BY updated_at DESC, file_id DESC
    ) = 1 AS is_current
FROM stored_files
