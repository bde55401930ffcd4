SELECT
    source_index,
    dd_account_name,
    coalesce(exception_id::VARCHAR, '') AS exception_id,
    coalesce(loan_id, '') AS loan_id,
    coalesce(exception_description, '') AS exception_description,
    coalesce(initial_comment, '') AS initial_comment,
    coalesce(condition_created_date::VARCHAR, '') AS condition_created_date,
    coalesce(dd_response_date::VARCHAR, '') AS dd_response_date,
    CASE is_dd_last_response WHEN true THEN 'True' WHEN false THEN 'False' ELSE '' END
        AS is_dd_last_response
FROM (
    SELECT *, row_number() OVER (
        ORDER BY exception_id NULLS FIRST, loan_id NULLS FIRST, dd_account_name NULLS FIRST,
            exception_description NULLS FIRST, initial_comment NULLS FIRST,
            condition_created_date NULLS FIRST, dd_response_date NULLS FIRST,
            is_dd_last_response NULLS FIRST
    ) - 1 AS source_index
    FROM diligence_items
)
WHERE dd_account_name IN ('Veltrane Review', 'Ombrik')
