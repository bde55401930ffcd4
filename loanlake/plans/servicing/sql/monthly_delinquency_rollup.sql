WITH closing_rows AS (
    SELECT * FROM {{_tracker_rows}} JOIN {{_month_closings}} USING (file_date)
    WHERE file_date >= DATE '2022-01-01'
),
product_groups(product_group, covered) AS (
    VALUES ('Total', NULL), ('DSCR', 'DSCR'), ('BRIDGE', 'Bridge')
),
files AS (
    SELECT file_name, file_date, bool_or(mba_header = 'MBA-Classification') AS is_old
    FROM closing_rows GROUP BY ALL
),
lines AS (
    SELECT
        file_name, product_group, mba, sum(balance) AS upb,
        100 * sum(balance)
            / nullif(sum(sum(balance)) OVER (PARTITION BY file_name, product_group), 0) AS pct
    FROM closing_rows JOIN product_groups ON covered IS NULL OR covered = product
    WHERE mba IS NOT NULL
    GROUP BY file_name, product_group, mba
),
derived(title, amounts, shares) AS (
    VALUES
        ('60+', ['60-89', '90-119', '120+'], ['60-89', '90-119', '120+']),
        ('60+ & REO', ['REO'], ['60-89', '90-119', '120+', 'REO'])
)
SELECT
    file_name, product_group, mba, false AS is_derived, upb, pct AS pct_of_upb,
    file_date, last_day(file_date) AS month_end
FROM lines JOIN files USING (file_name)
WHERE product_group = 'Total' OR NOT is_old
UNION ALL
SELECT
    file_name, product_group, title, true,
    coalesce(sum(upb) FILTER (list_contains(amounts, mba)), 0),
    coalesce(sum(pct) FILTER (list_contains(shares, mba)), 0),
    file_date, last_day(file_date)
FROM (SELECT * FROM files, product_groups, derived WHERE NOT is_old)
LEFT JOIN lines USING (file_name, product_group)
GROUP BY file_name, product_group, title, file_date
