SELECT
    firm AS dd_firm, env IS NULL AS no_loans, loan_id, originator, product, submit_date, max_amount
FROM (VALUES ('Veltrane Review'), ('Ombrik')) AS firms(firm)
LEFT JOIN {{_todays_deals}} ON dd_firm = firm AND loan_state = 'Submitted'
