SELECT network_region, (floor(temp_c / 5) * 5)::INT AS temp_band_c,
    least(floor(cloud_pct / 25) * 25, 75)::INT AS cloud_band_pct, count(*) AS hours,
    avg(demand_mw) AS mean_demand_mw, min(demand_mw) AS lowest_demand_mw,
    avg(suppression_mw) AS mean_suppression_mw,
    sum(suppression_mw) / nullif(sum(demand_gross_mw), 0) AS suppression_share
FROM daytime_weather
WHERE temp_c IS NOT NULL AND cloud_pct IS NOT NULL
GROUP BY ALL
