SELECT
    period, risk_bucket, count(*) AS loan_count, coalesce(sum(max_amount), 0) AS max_upb,
    100 * coalesce(sum(max_amount), 0)
        / nullif(sum(sum(max_amount)) OVER (PARTITION BY period), 0)::DOUBLE AS pct_of_upb,
    sum(risk_score * max_amount::DOUBLE)
        / nullif(sum(max_amount) FILTER (risk_score IS NOT NULL), 0) AS avg_risk_score
FROM {{_period_loans}}
WHERE risk_bucket IS NOT NULL
GROUP BY period, risk_bucket
