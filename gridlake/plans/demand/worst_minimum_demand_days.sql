SELECT network_region,
    (row_number() OVER (PARTITION BY network_region ORDER BY demand_mw, market_day))::INT AS day_rank,
    market_day, min_hour, demand_mw, suppression_mw, demand_mw / nullif(mean_mw, 0) AS share_of_mean
FROM daily_minimums
JOIN (SELECT network_region, avg(demand_mw) AS mean_mw FROM hourly_demand GROUP BY ALL) USING (network_region)
QUALIFY day_rank <= 10
