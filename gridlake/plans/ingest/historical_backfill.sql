SELECT request_id, count(state) AS total_chunks, count(*) FILTER (state = 'done') AS skipped,
    count(records) FILTER (state != 'done') AS fetched,
    count(*) FILTER (state != 'done' AND records IS NULL) AS unanswered,
    coalesce(sum(records) FILTER (state != 'done'), 0)::BIGINT AS total_rows
FROM (SELECT request_id FROM ingest_requests WHERE run_kind = 'backfill')
LEFT JOIN chunk_states USING (request_id)
LEFT JOIN (
    SELECT network_code, date_start, date_end, sum(row_count) AS records FROM complete_answers GROUP BY ALL
) USING (network_code, date_start, date_end)
GROUP BY ALL
