WITH loans AS (
    SELECT originator, max_amount, date_trunc('week', purchase_date)::DATE AS week
    FROM purchased_loans WHERE env = 'prod' AND originator IS NOT NULL AND purchase_date IS NOT NULL
),
weeks AS (
    SELECT originator, unnest(generate_series(first_week, last_week, INTERVAL 7 DAY))::DATE AS week
    FROM (
        SELECT originator, min(week) AS first_week, max(max(week)) OVER () AS last_week
        FROM loans GROUP BY 1
    )
),
rolling AS (
    SELECT *, sum(amount) OVER four / (count(*) OVER four)::DOUBLE AS rolling_4
    FROM (
        SELECT originator, week AS week_start, coalesce(sum(max_amount), 0) AS amount
        FROM weeks LEFT JOIN loans USING (originator, week)
        GROUP BY 1, 2
    )
    WINDOW four AS (PARTITION BY originator ORDER BY week_start ROWS 3 PRECEDING)
)
SELECT
    r.*,
    r.rolling_4 / nullif(m.rolling_4, 0) - 1 AS delta_4,
    r.amount / nullif(y.amount, 0)::DOUBLE - 1 AS yoy
FROM rolling r
LEFT JOIN rolling m ON m.originator = r.originator AND m.week_start = r.week_start - 28
LEFT JOIN rolling y ON y.originator = r.originator AND y.week_start = r.week_start - 364
