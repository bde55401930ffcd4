SELECT periods.*, loan_id, originator, purchase_date, max_amount, risk_score, risk_bucket
FROM (
    VALUES
        ('weekly', DATE '2024-06-24', DATE '2024-06-30'),
        ('monthly', DATE '2024-06-01', DATE '2024-06-30')
) AS periods(frequency, period_start, period_end)
JOIN purchased_loans ON purchase_date BETWEEN period_start AND period_end
WHERE env = 'prod'
