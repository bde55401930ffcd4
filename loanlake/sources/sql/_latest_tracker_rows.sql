-- The rows of the latest tracker day.
SELECT * FROM {{_tracker_rows}}
QUALIFY file_date = max(file_date) OVER ()
