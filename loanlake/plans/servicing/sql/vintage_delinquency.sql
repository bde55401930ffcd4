SELECT
    date_trunc('quarter', bought)::DATE AS vintage,
    date_diff('month', date_trunc('month', bought), month)::INTEGER AS months_on_book,
    count(*) AS loan_count,
    sum(balance) AS upb,
    count(*) FILTER (is_serious) AS serious_count,
    100 * sum(if(is_serious, balance, 0)) / nullif(sum(balance), 0) AS serious_pct
FROM {{_loan_days}}
JOIN {{_month_closings}} USING (file_date)
JOIN (
    SELECT loan_id, min(purchase_date) AS bought FROM purchased_loans WHERE env = 'prod' GROUP BY 1
) USING (loan_id)
WHERE date_trunc('month', bought) <= month
GROUP BY 1, 2
