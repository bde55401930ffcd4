SELECT
    'deal_loan_count' AS check_name,
    count(DISTINCT loan_id) FILTER (env = 'prod') AS prod_loan_count,
    count(DISTINCT loan_id) FILTER (env = 'nonprod') AS np_loan_count
FROM deal_loans
UNION ALL
SELECT
    'purchased_loan_count',
    count(DISTINCT loan_id) FILTER (env = 'prod'),
    count(DISTINCT loan_id) FILTER (env = 'nonprod')
FROM purchased_loans
UNION ALL
SELECT
    'snapshot_loan_count',
    count(DISTINCT loan_id) FILTER (env = 'prod'),
    count(DISTINCT loan_id) FILTER (env = 'nonprod')
FROM purchased_loans WHERE in_snapshot
