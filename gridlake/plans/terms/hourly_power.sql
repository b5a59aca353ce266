-- Mean power per series and hour.
SELECT network_region, fueltech, date_trunc('hour', market_time) AS market_hour,
    round(avg(power_mw), 6) AS power_mw, count(power_mw) AS readings, max(power_mw) AS peak_mw
FROM current_power
GROUP BY ALL
