SELECT
    week_start,
    strftime(week_start, '%m/%d') || ' - ' || strftime(week_start + 6, '%m/%d') AS week_range,
    coalesce(sum(max_amount) FILTER (state_code = 'CA'), 0) AS amount_ca,
    coalesce(sum(max_amount) FILTER (state_code = 'CO'), 0) AS amount_co,
    coalesce(sum(max_amount) FILTER (state_code = 'AZ'), 0) AS amount_az,
    coalesce(sum(max_amount) FILTER (state_code = 'WA'), 0) AS amount_wa,
    coalesce(sum(max_amount) FILTER (state_code = 'OR'), 0) AS amount_or,
    coalesce(sum(max_amount) FILTER (state_code = 'TX'), 0) AS amount_tx,
    coalesce(sum(max_amount) FILTER (state_code = 'MO'), 0) AS amount_mo,
    coalesce(sum(max_amount) FILTER (
        coalesce(state_code, '') NOT IN ('CA', 'CO', 'AZ', 'WA', 'OR', 'TX', 'MO')
    ), 0) AS non_top_7,
    coalesce(sum(max_amount), 0) AS total_sum,
    count(env) AS total_count
FROM {{_merchant_weeks}}
GROUP BY week_start
