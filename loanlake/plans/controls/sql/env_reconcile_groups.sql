SELECT
    check_name,
    label AS group_label,
    coalesce(max(loans) FILTER (env = 'prod'), 0) AS prod_loan_count,
    coalesce(max(loans) FILTER (env = 'nonprod'), 0) AS np_loan_count,
    prod_loan_count - np_loan_count AS difference
FROM {{_group_counts}}
GROUP BY 1, 2
