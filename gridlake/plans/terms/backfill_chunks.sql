-- The chunks of every backfill request, and their file names.
SELECT *,
    network_code || '/backfill/power_region_fueltech_' || dates || '.csv' AS power_path,
    network_code || '/backfill/demand_region_' || dates || '.csv' AS demand_path
FROM (
    SELECT request_id, network_code, date_start, least(date_start + step, range_end) AS date_end,
        (row_number() OVER (PARTITION BY request_id ORDER BY date_start))::INT AS chunk_no,
        strftime(date_start, '%Y%m%d_') || strftime(date_end, '%Y%m%d') AS dates
    FROM (
        SELECT *, to_days(coalesce(max_days, 32)) AS step,
            unnest(range(range_start, range_end, step)) AS date_start
        FROM ingest_requests
        WHERE run_kind = 'backfill' AND range_start < range_end AND coalesce(max_days, 32) >= 1
    )
)
