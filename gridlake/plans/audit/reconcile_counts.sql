SELECT dataset, file_path, file_rows, coalesce(loaded, 0) AS table_rows, file_rows - table_rows AS lost_rows,
    CASE
        WHEN file_rows IS NULL THEN 'file_gone'
        WHEN lost_rows = 0 THEN 'match'
        WHEN table_rows = 0 THEN 'not_loaded'
        ELSE 'mismatch'
    END AS status
FROM (SELECT dataset, file_path, count(*) FILTER (is_data) AS file_rows FROM dataset_lines GROUP BY ALL)
FULL JOIN (
    SELECT 'power' AS dataset, source_file AS file_path, count(*) AS loaded FROM power_readings GROUP BY ALL
    UNION ALL
    SELECT 'demand', source_file, count(*) FROM demand_readings GROUP BY ALL
) USING (dataset, file_path)
