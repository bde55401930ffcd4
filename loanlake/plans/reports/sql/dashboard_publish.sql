WITH changes AS {{dashboard_day_over_day}},
submissions AS {{dashboard_submissions}},
channels AS {{dashboard_channel_shares}},
sheets(sheet_no, sheet, size) AS (
    SELECT 1, 'product_matrix', count(*) FROM {{dashboard_product_matrix}}
    UNION ALL SELECT 2, 'post_change', count(*) FROM changes WHERE scope = 'POST'
    UNION ALL SELECT 3, 'pre_change', count(*) FROM changes WHERE scope = 'PRE'
    UNION ALL SELECT 4, 'combined_change', count(*) FROM changes WHERE scope = 'ALL'
    UNION ALL SELECT 5, 'pre_submissions', count(*) FROM submissions WHERE close_type = 'PRE'
    UNION ALL SELECT 6, 'post_submissions', count(*) FROM submissions WHERE close_type = 'POST'
    UNION ALL SELECT 7, 'pre_channels', count(*) FROM channels WHERE scope = 'PRE'
    UNION ALL SELECT 8, 'post_channels', count(*) FROM channels WHERE scope = 'POST'
    UNION ALL SELECT 9, 'all_channels', count(*) FROM channels WHERE scope = 'ALL'
    UNION ALL SELECT 10, 'loan_export', count(*) FROM {{_todays_deals}}
)
SELECT sheet_no, sheet, is_released AS is_published, if(is_released, size, NULL) AS row_count
FROM sheets, {{report_release_gate}}
WHERE report_date = DATE '2024-07-01' AND cutoff = '12:30'
