SELECT network_region, fueltech, window_end - INTERVAL 7 DAY AS window_start, window_end,
    count(power_mw) AS hours, sum(power_mw) AS energy_mwh, max(power_mw) AS peak_mw
FROM (
    SELECT *, (SELECT date_trunc('hour', max(landed_utc) + INTERVAL 10 HOUR) FROM power_readings) AS window_end
    FROM hourly_power
)
WHERE market_hour >= window_end - INTERVAL 7 DAY AND market_hour < window_end
GROUP BY ALL
