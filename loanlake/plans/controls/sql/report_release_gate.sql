SELECT *, finished_runs > 0 AND stop_markers = 0 AS is_released
FROM (
    SELECT
        day::DATE AS report_date,
        cutoff,
        (
            SELECT count(*) FROM run_log
            WHERE run_finished_time::DATE = day::DATE
                AND run_finished_time::TIME >= (cutoff || ':00')::TIME
        ) AS finished_runs,
        (
            SELECT count(*) FROM stored_files
            WHERE bucket_name = 'control' AND file_path LIKE '%.log' AND updated_at::DATE = day::DATE
        ) AS stop_markers
    FROM generate_series(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY) AS days(day),
        (VALUES ('12:30'), ('17:30')) AS cutoffs(cutoff)
)
