SELECT network_region, day_class, count(*) AS day_count, avg((isodow(market_day) >= 6)::INT) AS weekend_share,
    avg(demand_mw) AS mean_minimum_mw, avg(temp_c) AS mean_temp_c, avg(cloud_pct) AS mean_cloud_pct,
    avg(irradiance_wm2) AS mean_irradiance_wm2
FROM (
    SELECT *, if(ntile(10) OVER (PARTITION BY network_region ORDER BY demand_mw, market_day) = 1,
        'low', 'other') AS day_class
    FROM daily_minimums
) LEFT JOIN region_weather USING (network_region, market_hour)
GROUP BY ALL
