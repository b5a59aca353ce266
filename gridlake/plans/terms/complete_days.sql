-- The 24 hourly demands of each day that has them all.
SELECT network_region, market_day, list(demand_mw ORDER BY market_hour) AS demands
FROM hourly_demand
GROUP BY ALL
HAVING count(demand_mw) = 24 AND max(demand_mw) > 0
