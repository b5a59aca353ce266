SELECT '1h' AS grain, network_region, fueltech, market_hour AS period_start, power_mw,
    power_mw AS energy_mwh, readings, peak_mw
FROM hourly_power
UNION ALL
SELECT '1d', network_region, fueltech, market_hour::DATE::TIMESTAMP, avg(power_mw), sum(power_mw),
    sum(readings)::BIGINT, max(peak_mw)
FROM hourly_power
GROUP BY ALL
