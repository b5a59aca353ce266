-- The exact numbers of usable rows, distinct readings and distinct hours per region and month.
SELECT network_region, date_trunc('month', market_time)::DATE AS market_month, count(*) AS usable_rows,
    count(DISTINCT (fueltech, market_time)) AS readings,
    count(DISTINCT date_trunc('hour', market_time)) AS hours
FROM usable_power
GROUP BY ALL
