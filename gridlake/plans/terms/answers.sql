-- The latest successful reply to each call, with a summary of its records.
SELECT network_code, dataset, date_start, date_end, coalesce(row_count, 0) AS row_count,
    coalesce(region_count, 0) AS region_count, value_sum
FROM api_responses LEFT JOIN (
    SELECT response_id, count(*) AS row_count,
        count(DISTINCT nullif(network_region, '')) AS region_count, sum(value) AS value_sum
    FROM (
        SELECT response_id, network_region, power AS value FROM power_records
        UNION ALL
        SELECT response_id, network_region, demand FROM demand_records
    )
    GROUP BY ALL
) USING (response_id)
WHERE http_status = 200 AND dataset IN ('power', 'demand')
QUALIFY row_number() OVER (
    PARTITION BY network_code, dataset, date_start, date_end
    ORDER BY fetched_utc DESC, response_id DESC) = 1
