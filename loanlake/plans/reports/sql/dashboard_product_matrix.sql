SELECT
    if(grouping(d.originator) = 1, 'Grand Total', d.originator) AS originator,
    grouping(d.originator) = 1 AS is_total,
    coalesce(sum(current_balance) FILTER (product = 'Bridge' AND is_pre), 0) AS bridge_pre,
    coalesce(sum(current_balance) FILTER (product = 'Bridge' AND NOT is_pre), 0) AS bridge_post,
    coalesce(sum(current_balance) FILTER (product = 'DSCR' AND is_pre), 0) AS dscr_pre,
    coalesce(sum(current_balance) FILTER (product = 'DSCR' AND NOT is_pre), 0) AS dscr_post,
    coalesce(sum(current_balance) FILTER (product = 'Ground Up' AND is_pre), 0) AS ground_up_pre,
    coalesce(sum(current_balance) FILTER (product = 'Ground Up' AND NOT is_pre), 0) AS ground_up_post,
    coalesce(sum(current_balance) FILTER (is_pre), 0) AS total_pre,
    coalesce(sum(current_balance) FILTER (NOT is_pre), 0) AS total_post
FROM (SELECT *, close_type = 'PRE' AS is_pre FROM {{_todays_deals}}) d
WHERE close_type IN ('PRE', 'POST')
GROUP BY ROLLUP (d.originator)
