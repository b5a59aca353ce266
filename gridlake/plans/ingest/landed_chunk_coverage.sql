WITH named AS (
    SELECT unnest(regexp_extract(
        file_path, '^([^/]+)/backfill/(power_region_fueltech|demand_region)_(\d{8})_(\d{8})\.csv$',
        ['network_code', 'prefix', 'first_date', 'last_date']))
    FROM (
        SELECT file_path FROM landed_lines
        UNION SELECT source_file FROM power_readings
        UNION SELECT source_file FROM demand_readings
    )
), dated AS (
    SELECT network_code, split_part(prefix, '_', 1) AS dataset,
        try_strptime(first_date, '%Y%m%d') AS opens, try_strptime(last_date, '%Y%m%d') AS closes
    FROM named
    WHERE opens < closes
), covered_days AS (
    SELECT network_code, dataset, covered::DATE AS covered, count(*) AS times,
        count(*) FILTER (covered = opens) AS files
    FROM (SELECT *, unnest(range(opens, closes, INTERVAL 1 DAY)) AS covered FROM dated)
    GROUP BY ALL
), spans AS (
    SELECT network_code, dataset, min(covered) AS span_start, max(covered) + 1 AS span_end,
        sum(files)::BIGINT AS files, sum(times - 1)::BIGINT AS overlap_days
    FROM (
        SELECT *, covered - (row_number() OVER (PARTITION BY network_code, dataset ORDER BY covered))::INT AS span
        FROM covered_days
    )
    GROUP BY network_code, dataset, span
)
SELECT *, (lead(span_start) OVER (PARTITION BY network_code, dataset ORDER BY span_start) - span_end)::INT AS gap_days
FROM spans
