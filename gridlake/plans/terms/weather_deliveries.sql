-- Weather rows with impossible values blanked, numbered from the newest of each observation.
SELECT station_id, observed_utc, received_utc, network_region, lon, lat,
    observed_utc + INTERVAL 10 HOUR AS market_time,
    if(sent_temp_c BETWEEN -60 AND 60, sent_temp_c, NULL) AS temp_c,
    if(sent_cloud_pct BETWEEN 0 AND 100, sent_cloud_pct, NULL) AS cloud_pct,
    if(sent_irradiance_wm2 BETWEEN 0 AND 1500, sent_irradiance_wm2, NULL) AS irradiance_wm2,
    count(*) OVER observation AS versions,
    row_number() OVER (
        observation ORDER BY received_utc DESC, sent_temp_c DESC, sent_cloud_pct DESC,
            sent_irradiance_wm2 DESC, network_region DESC, lon DESC, lat DESC) AS recency
FROM finite_weather
WINDOW observation AS (PARTITION BY station_id, observed_utc)
