SELECT
    if(grouping(loan_state) = 1, 'Total', loan_state) AS loan_status,
    grouping(loan_state) = 1 AS is_total,
    format('${:,.2f}', coalesce(sum(initial_amount), 0)) AS initial_loan_amount,
    format('${:,.2f}', coalesce(sum(max_amount), 0)) AS maximum_loan_amount,
    count(*) AS loan_count
FROM {{_todays_deals}}
WHERE channel = 'Table Funded'
GROUP BY ROLLUP (loan_state)
