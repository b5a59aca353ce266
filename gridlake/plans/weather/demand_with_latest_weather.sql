SELECT reading.network_region, reading.market_time, demand_mw, station_id, observed_utc, temp_c, irradiance_wm2
FROM current_demand AS reading
LEFT JOIN (
    SELECT *, unnest([market_time::DATE, market_time::DATE + 1]) AS serves_day
    FROM current_observations
    WHERE temp_c IS NOT NULL
) AS seen ON seen.network_region = reading.network_region AND serves_day = reading.market_time::DATE
    AND seen.market_time BETWEEN reading.market_time - INTERVAL 3 HOUR AND reading.market_time
QUALIFY row_number() OVER (
    PARTITION BY reading.network_region, reading.market_time ORDER BY observed_utc DESC, station_id) = 1
