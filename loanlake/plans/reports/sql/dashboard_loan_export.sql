SELECT
    originator, loan_id, product, close_type, loan_state,
    CASE WHEN try_cast(created_date AS DATE)::VARCHAR = created_date AND length(created_date) = 10
        THEN strftime(created_date::DATE, '%m-%d-%Y') ELSE created_date END AS created_date,
    strftime(submit_date, '%m-%d-%Y') AS submit_date,
    CASE WHEN try_cast(closing_date AS DATE)::VARCHAR = closing_date AND length(closing_date) = 10
        THEN strftime(closing_date::DATE, '%m-%d-%Y') ELSE closing_date END AS closing_date,
    property_address,
    format('${:,.2f}', current_balance) AS current_balance,
    format('${:,.2f}', max_amount) AS max_amount
FROM {{_todays_deals}}
