SELECT network_region, weather_variable, count(*) AS hours, avg(value) AS mean_value,
    if(min(value) < max(value) AND min(demand_mw) < max(demand_mw), corr(value, demand_mw), NULL) AS corr_demand,
    if(min(value) < max(value) AND count(DISTINCT round(suppression_mw, 6)) > 1,
        corr(value, suppression_mw), NULL) AS corr_suppression
FROM daytime_weather UNPIVOT (value FOR weather_variable IN (temp_c, cloud_pct, irradiance_wm2))
GROUP BY ALL
