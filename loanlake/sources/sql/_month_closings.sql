-- The last tracker day of each month before the run's.
SELECT date_trunc('month', file_date)::DATE AS month, max(file_date) AS file_date
FROM {{_tracker_rows}}
WHERE file_date < DATE '2024-07-01'
GROUP BY 1
