-- Distinct loans per check, environment and label.
SELECT check_name, env, label, count(DISTINCT loan_id) AS loans
FROM (
    SELECT 'deal_status' AS check_name, env, loan_state AS label, loan_id FROM deal_loans
    UNION ALL SELECT 'purchased_status', env, loan_status, loan_id FROM purchased_loans
    UNION ALL SELECT 'servicer', env, source_servicer, loan_id FROM purchased_loans
)
WHERE env IN ('prod', 'nonprod')
GROUP BY ALL
