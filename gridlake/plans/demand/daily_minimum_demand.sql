SELECT network_region, market_day, min_hour, demand_mw, demand_gross_mw, suppression_mw, daytime_hours
FROM daily_minimums
