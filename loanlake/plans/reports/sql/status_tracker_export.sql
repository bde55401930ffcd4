SELECT
    file_name, row_no, loan_id, originator, servicer, product, mba, days_delinquent, maturity_date,
    CASE WHEN NOT isnan(upb_actual_ending) THEN format('${:,.2f}', upb_actual_ending) END AS upb_text,
    purchase_date, max_amount
FROM {{_latest_tracker_rows}}
LEFT JOIN (
    SELECT loan_id, min(purchase_date) AS purchase_date, max(max_amount) AS max_amount
    FROM purchased_loans WHERE env = 'prod' GROUP BY 1
) USING (loan_id)
