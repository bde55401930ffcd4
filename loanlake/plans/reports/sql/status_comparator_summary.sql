SELECT
    coalesce(c.change_kind, 'Grand Total') AS change_kind, previous_mba, current_mba,
    count(*) AS loan_count,
    coalesce(sum(if(c.change_kind = 'gone', previous_upb, current_upb)), 0) AS upb
FROM {{status_comparator}} c
GROUP BY GROUPING SETS ((c.change_kind, previous_mba, current_mba), ())
