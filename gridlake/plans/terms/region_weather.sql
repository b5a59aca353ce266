-- Mean weather per region and hour.
SELECT network_region, date_trunc('hour', market_time) AS market_hour,
    round(avg(temp_c), 6) AS temp_c, round(avg(cloud_pct), 6) AS cloud_pct,
    round(avg(irradiance_wm2), 6) AS irradiance_wm2
FROM current_observations
WHERE network_region IS NOT NULL
GROUP BY ALL
