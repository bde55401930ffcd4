SELECT
    *,
    current_balance / nullif(sum(current_balance) OVER (PARTITION BY close_type), 0)::DOUBLE AS upb_share
FROM (
    SELECT
        close_type, originator, channel,
        count(*) AS loan_count,
        coalesce(sum(initial_amount), 0) AS initial_amount,
        coalesce(sum(max_amount), 0) AS max_amount,
        coalesce(sum(current_balance), 0) AS current_balance
    FROM {{_todays_deals}}
    WHERE close_type IN ('PRE', 'POST')
    GROUP BY 1, 2, 3
)
