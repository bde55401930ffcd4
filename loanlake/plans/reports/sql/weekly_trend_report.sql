WITH events AS (
    SELECT *, date_trunc('week', if(is_purchase, purchase_date, payoff_date))::DATE AS week
    FROM purchased_loans, (VALUES (true), (false)) AS kinds(is_purchase)
    WHERE env = 'prod'
),
weeks AS (
    SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week_start
    FROM events
),
sections(section_no, section) AS (
    VALUES (1, 'Purchases'), (2, 'Loan Count'), (3, 'Payoffs'), (4, 'Payoff Count'),
        (5, 'WAC'), (6, 'NET-WAC'), (7, 'Purchase Premium')
)
SELECT
    section_no, line, week_start, section,
    CASE
        WHEN section_no IN (1, 3) THEN coalesce(sum(max_amount), 0)::DOUBLE
        WHEN section_no IN (2, 4) THEN count(env)
        WHEN section_no = 5 THEN sum(interest_rate * max_amount::DOUBLE)
            / nullif(sum(max_amount) FILTER (interest_rate IS NOT NULL), 0)
        WHEN section_no = 6 THEN sum(net_yield * max_amount::DOUBLE)
            / nullif(sum(max_amount) FILTER (net_yield IS NOT NULL), 0)
        ELSE sum(purchase_price) FILTER (initial_amount IS NOT NULL)
            / nullif(sum(initial_amount) FILTER (purchase_price IS NOT NULL), 0)::DOUBLE - 1
    END AS figure
FROM (SELECT * FROM sections, weeks, (VALUES ('Total'), ('Bridge'), ('DSCR')) AS lines(line))
LEFT JOIN events
    ON week = week_start AND line IN ('Total', product) AND is_purchase = (section_no NOT IN (3, 4))
GROUP BY 1, 2, 3, 4
