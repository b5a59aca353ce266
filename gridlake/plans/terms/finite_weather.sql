-- Weather rows with NaN and the infinities as null.
SELECT station_id, observed_utc, received_utc, network_region,
    if(isfinite(temp_c), temp_c, NULL) AS sent_temp_c,
    if(isfinite(cloud_pct), cloud_pct, NULL) AS sent_cloud_pct,
    if(isfinite(irradiance_wm2), irradiance_wm2, NULL) AS sent_irradiance_wm2,
    if(isfinite(lon), lon, NULL) AS lon,
    if(isfinite(lat), lat, NULL) AS lat
FROM weather_obs
