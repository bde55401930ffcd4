SELECT
    run_date, directory,
    row_number() OVER (PARTITION BY run_date, directory ORDER BY file_name DESC)::INTEGER AS pick_no,
    file_name
FROM (SELECT DISTINCT directory, file_name FROM {{_named_files}} WHERE file_path LIKE 'custody/%')
JOIN (
    VALUES (DATE '2024-06-28', 'vault.out.202406'), (DATE '2024-07-01', 'vault.out.2024')
) AS runs(run_date, prefix) ON starts_with(file_name, prefix)
WHERE ends_with(file_name, 'DOCUMENT_INVENTORY_WITH_EXCEPTIONS_ALL_ACCOUNTS.xlsx')
QUALIFY pick_no <= 2
