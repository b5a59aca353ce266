SELECT request_id, dataset, date_start, date_end, if(prefix IS NULL, 'failed', 'landed') AS status,
    network_code || '/recent/' || prefix || strftime(run_time, '_%Y%m%d_%H%M%S.csv') AS file_path,
    coalesce(row_count, 0) AS row_count, value_sum
FROM (
    SELECT request_id, network_code, unnest(['power', 'demand']) AS dataset,
        requested_utc + INTERVAL 10 HOUR AS run_time, date_trunc('hour', run_time) AS date_end,
        date_end - INTERVAL 7 DAY AS date_start
    FROM ingest_requests
    WHERE run_kind = 'recent'
) LEFT JOIN complete_answers USING (network_code, dataset, date_start, date_end)
