SELECT network_region, market_hour, demand_mw, demand_gross_mw,
    max(power_mw) FILTER (fueltech = 'solar_rooftop') AS rooftop_mw,
    max(power_mw) FILTER (fueltech = 'solar_utility') AS utility_solar_mw,
    sum(power_mw) AS generation_mw, count(power_mw) AS fuels,
    demand_gross_mw - demand_mw - rooftop_mw AS unexplained_mw
FROM hourly_demand LEFT JOIN hourly_power USING (network_region, market_hour)
GROUP BY network_region, market_hour, demand_mw, demand_gross_mw
