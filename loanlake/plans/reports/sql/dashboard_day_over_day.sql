WITH deals AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date DESC) AS age
    FROM deal_loans WHERE env = 'prod'
),
lines AS (
    SELECT
        scope,
        if(grouping(d.originator) = 1, 'Grand Total', d.originator) AS originator,
        grouping(d.originator) = 1 AS is_total,
        coalesce(sum(d.current_balance) FILTER (age = 2), 0) AS previous_balance,
        coalesce(sum(d.current_balance) FILTER (age = 1), 0) AS current_balance
    FROM (VALUES ('PRE'), ('POST'), ('ALL')) AS scopes(scope)
    LEFT JOIN deals d ON age <= 2 AND close_type IN ('PRE', 'POST') AND scope IN (close_type, 'ALL')
    GROUP BY GROUPING SETS ((scope), (scope, d.originator))
    HAVING grouping(d.originator) = 1 OR count(age) > 0
)
SELECT *, current_balance - previous_balance AS delta FROM lines
