WITH gaps AS (
    SELECT * FROM power_gaps LEFT JOIN network_regions USING (network_region)
), offers AS (
    SELECT network_code, network_region, fueltech, power,
        try_strptime(interval_text[1:19], '%Y-%m-%dT%H:%M:%S') + CASE interval_text[20:]
            WHEN '' THEN INTERVAL 0 HOUR
            WHEN 'Z' THEN INTERVAL 10 HOUR
            ELSE INTERVAL 10 HOUR - try_cast(ltrim(interval_text[20:], '+') || ':00' AS INTERVAL)
        END AS market_time
    FROM power_records JOIN api_responses USING (response_id)
    WHERE power IS NOT NULL
        AND regexp_full_match(interval_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?')
    QUALIFY row_number() OVER (
        PARTITION BY network_code, network_region, fueltech, market_time
        ORDER BY fetched_utc DESC, response_id DESC, power DESC) = 1
), repaired AS (
    SELECT network_region, fueltech, gap_start, date_trunc('hour', market_time) AS market_hour,
        count(*) AS readings, round(avg(power), 6) AS power_mw
    FROM gaps JOIN offers USING (network_code, network_region, fueltech)
    WHERE gap_start <= market_time AND market_time < gap_end
    GROUP BY ALL
)
SELECT network_region, fueltech, gap_start, gap_end, network_code,
    coalesce(sum(readings), 0)::BIGINT AS recovered_readings, count(market_hour) AS repaired_hours,
    any_value(missing_hours) - count(market_hour) AS open_hours, sum(power_mw) AS recovered_mwh
FROM gaps LEFT JOIN repaired USING (network_region, fueltech, gap_start)
GROUP BY ALL
