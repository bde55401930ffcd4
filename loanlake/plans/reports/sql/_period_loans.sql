-- Production's purchases, once for each credit period that covers them.
SELECT *
FROM (
    VALUES
        ('prior_week', DATE '2024-06-24'),
        ('trailing_4_weeks', DATE '2024-06-03'),
        ('half_year', DATE '2024-01-01')
) AS periods(period, first_day)
JOIN purchased_loans ON purchase_date BETWEEN first_day AND DATE '2024-06-30'
WHERE env = 'prod'
