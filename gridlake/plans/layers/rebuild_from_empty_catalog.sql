WITH fetched AS (
    SELECT *,
        try_strptime(interval_text[1:19], '%Y-%m-%dT%H:%M:%S') + CASE interval_text[20:]
            WHEN '' THEN INTERVAL 0 HOUR
            WHEN 'Z' THEN INTERVAL 10 HOUR
            ELSE INTERVAL 10 HOUR - try_cast(ltrim(interval_text[20:], '+') || ':00' AS INTERVAL)
        END AS market_time
    FROM (SELECT * FROM power_records WHERE fueltech != '' UNION ALL BY NAME SELECT * FROM demand_records)
    JOIN (SELECT response_id, fetched_utc FROM api_responses) USING (response_id)
    WHERE network_region != '' AND regexp_full_match(
        interval_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?')
), by_hour AS (
    SELECT network_region, fueltech, date_trunc('hour', market_time) AS market_hour,
        round(avg(power), 6) AS power, round(avg(demand), 6) AS demand,
        round(avg(demand_gross), 6) AS demand_gross
    FROM (
        SELECT * FROM fetched
        WHERE market_time IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY network_region, fueltech, market_time
            ORDER BY fetched_utc DESC, response_id DESC, power DESC, demand DESC, demand_gross DESC) = 1
    )
    GROUP BY ALL
)
SELECT network_region, market_hour::DATE AS market_day, count(demand) AS demand_hours,
    sum(demand) AS demand_mwh, sum(demand_gross) AS demand_gross_mwh,
    sum(power) FILTER (fueltech = 'solar_rooftop') AS rooftop_mwh, sum(power) AS generation_mwh,
    min(demand) FILTER (hour(market_hour) BETWEEN 10 AND 15) AS min_daytime_demand_mw
FROM by_hour
GROUP BY ALL
