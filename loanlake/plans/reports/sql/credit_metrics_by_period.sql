SELECT
    period, line, sum(max_amount) AS max_upb,
    sum(fico * max_amount::DOUBLE) / nullif(sum(max_amount) FILTER (fico IS NOT NULL), 0) AS avg_fico,
    sum(as_is_ltv * max_amount::DOUBLE)
        / nullif(sum(max_amount) FILTER (as_is_ltv IS NOT NULL), 0) AS avg_ltv,
    sum(as_is_ltv * max_amount::DOUBLE) FILTER (loan_purpose = 'Purchase')
        / nullif(sum(max_amount) FILTER (as_is_ltv IS NOT NULL AND loan_purpose = 'Purchase'), 0)
        AS purchase_ltv,
    100 * sum(if(borrower_experience >= 3, max_amount, 0))
        / nullif(sum(max_amount), 0)::DOUBLE AS experienced_pct,
    100 * sum(if(max_amount >= if(state_code = 'CA', 1000000, 750000), max_amount, 0))
        FILTER (property_type = 'SFR 1-4')
        / nullif(sum(max_amount) FILTER (property_type = 'SFR 1-4'), 0)::DOUBLE AS high_balance_pct
FROM {{_period_loans}}
JOIN (VALUES ('Total'), ('Bridge'), ('DSCR')) AS lines(line) ON line IN ('Total', product)
WHERE max_amount IS NOT NULL
GROUP BY 1, 2
