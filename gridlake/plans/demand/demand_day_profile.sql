SELECT network_region, date_trunc('month', market_hour)::DATE AS market_month,
    if(isodow(market_hour) >= 6, 'weekend', 'weekday') AS day_type, hour(market_hour)::INT AS hour_of_day,
    count(*) AS hours, avg(demand_mw) AS mean_demand_mw, avg(demand_gross_mw) AS mean_gross_mw,
    avg(suppression_mw) AS mean_suppression_mw, min(demand_mw) AS lowest_demand_mw
FROM hourly_demand
WHERE suppression_mw IS NOT NULL
GROUP BY ALL
