SELECT coalesce(COLUMNS(*)::VARCHAR, '')
FROM (
    SELECT
        seller_loan_id, loan_id, originator, purchase_date,
        format('${:,.2f}', purchase_price) AS purchase_price,
        format('${:,.2f}', initial_amount) AS min_upb,
        format('${:,.2f}', max_amount) AS max_upb,
        as_is_ltv, loan_purpose, fico, interest_rate AS rate, property_address AS address,
        state_code, property_type, product
    FROM purchased_loans
    WHERE env = 'prod' AND purchase_date BETWEEN DATE '2024-06-24' AND DATE '2024-06-28'
)
