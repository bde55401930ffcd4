WITH balances AS (
    SELECT scope, channel, coalesce(sum(current_balance), 0) AS balance
    FROM {{_todays_deals}}
    JOIN (VALUES ('PRE'), ('POST'), ('ALL')) AS scopes(scope)
        ON scope = close_type OR (scope = 'ALL' AND channel IS NOT NULL)
    WHERE close_type IN ('PRE', 'POST')
    GROUP BY 1, 2
),
quotients AS (
    SELECT
        *,
        (balance * 1000000)::HUGEINT AS above,
        nullif((sum(balance) OVER (PARTITION BY scope) * 100)::HUGEINT, 0) AS below
    FROM balances
),
shares AS (
    SELECT
        *,
        abs(above) // abs(below) AS whole,
        2 * (abs(above) % abs(below)) - abs(below) AS past_half,
        sign(above) * sign(below)
            * (whole + (past_half > 0 OR (past_half = 0 AND whole % 2 = 1))::INTEGER) AS hundredths
    FROM quotients
)
SELECT
    scope, channel, balance,
    hundredths::DECIMAL(22, 0) * 0.01 AS pct_upb,
    format('{:,.2f}%', hundredths / 100) AS pct_text
FROM shares
WHERE channel IS NOT NULL
