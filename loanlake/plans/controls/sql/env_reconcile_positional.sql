WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY check_name, env ORDER BY label NULLS FIRST) AS line_no
    FROM {{_group_counts}}
)
SELECT
    check_name, line_no::INTEGER AS line_no,
    p.label AS prod_label, p.loans AS prod_loan_count, n.label AS np_label, n.loans AS np_loan_count,
    p.env IS NOT NULL AND n.env IS NOT NULL AND p.label IS NOT DISTINCT FROM n.label AS is_aligned
FROM (SELECT * FROM lines WHERE env = 'prod') p
FULL JOIN (SELECT * FROM lines WHERE env = 'nonprod') n USING (check_name, line_no)
