SELECT network_region, fueltech, market_time, market_time - INTERVAL 10 HOUR AS interval_utc, power_mw,
    source_file, versions
FROM current_power
