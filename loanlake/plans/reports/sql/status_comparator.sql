WITH days AS (
    SELECT file_date, row_number() OVER (ORDER BY file_date DESC) AS age
    FROM {{_tracker_rows}} GROUP BY file_date
),
loans AS (
    SELECT loan_id, age, mba, if(isnan(upb_actual_ending), NULL, upb_actual_ending) AS upb
    FROM {{_loan_days}} JOIN days USING (file_date)
)
SELECT
    loan_id,
    CASE WHEN p.age IS NULL THEN 'new' WHEN c.age IS NULL THEN 'gone' ELSE 'changed' END
        AS change_kind,
    p.mba AS previous_mba, c.mba AS current_mba, p.upb AS previous_upb, c.upb AS current_upb
FROM (SELECT * FROM loans WHERE age = 2) p
FULL JOIN (SELECT * FROM loans WHERE age = 1) c USING (loan_id)
WHERE p.age IS NULL OR c.age IS NULL OR p.mba IS DISTINCT FROM c.mba
