-- Every version of every power reading.
SELECT network_region, fueltech, market_time, landed_utc, source_file,
    if(isfinite(power), power, NULL) AS power_mw
FROM power_readings JOIN readable_intervals USING (interval_text)
WHERE network_region != '' AND fueltech != ''
