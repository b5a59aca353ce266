SELECT station_id, observed_utc, market_time, temp_c, cloud_pct, irradiance_wm2, network_region, versions,
    station.lon AS station_lon, station.lat AS station_lat
FROM current_observations LEFT JOIN station_positions AS station USING (station_id)
