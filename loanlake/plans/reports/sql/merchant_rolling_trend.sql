SELECT
    week_start, amount, loan_count, interest / nullif(rated, 0) AS wac,
    avg(amount::DOUBLE) OVER four AS amount_4,
    avg(loan_count) OVER four AS count_4,
    sum(interest) OVER four / nullif(sum(rated) OVER four, 0) AS wac_4,
    avg(amount::DOUBLE) OVER eight AS amount_8,
    avg(loan_count) OVER eight AS count_8
FROM (
    SELECT
        week_start, coalesce(sum(max_amount), 0) AS amount, count(env) AS loan_count,
        sum(interest_rate * max_amount::DOUBLE) AS interest,
        sum(max_amount) FILTER (interest_rate IS NOT NULL) AS rated
    FROM {{_merchant_weeks}}
    GROUP BY week_start
)
WINDOW four AS (ORDER BY week_start ROWS 3 PRECEDING), eight AS (ORDER BY week_start ROWS 7 PRECEDING)
