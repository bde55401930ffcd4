-- Each loan's last row on each tracker day.
SELECT * FROM {{_tracker_rows}}
WHERE loan_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY loan_id, file_date ORDER BY file_name DESC, row_no DESC) = 1
