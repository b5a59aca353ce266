SELECT network_region, row_count, files, null_power, coalesce(sum(copies), 0)::BIGINT AS usable_rows,
    count(DISTINCT fueltech) AS fuels, count(copies) AS reading_keys,
    count(*) FILTER (copies > 1) AS repeated_keys, count(*) FILTER (powers > 1) AS revised_keys,
    min(market_time) AS first_time, max(market_time) AS last_time
FROM (
    SELECT network_region, count(*) AS row_count, count(DISTINCT source_file) AS files,
        count(*) FILTER (isfinite(power) IS NOT TRUE) AS null_power
    FROM power_readings
    GROUP BY ALL
) LEFT JOIN (
    SELECT network_region, fueltech, market_time, count(*) AS copies, count(DISTINCT power_mw) AS powers
    FROM usable_power
    GROUP BY ALL
) USING (network_region)
GROUP BY ALL
