SELECT network_region, market_day, min_hour, demand_mw, demand_gross_mw, suppression_mw,
    suppression_mw / nullif(demand_gross_mw, 0) AS suppression_share, power_mw AS rooftop_mw,
    temp_c, cloud_pct, irradiance_wm2
FROM daily_minimums
LEFT JOIN (SELECT * FROM hourly_power WHERE fueltech = 'solar_rooftop') USING (network_region, market_hour)
LEFT JOIN region_weather USING (network_region, market_hour)
