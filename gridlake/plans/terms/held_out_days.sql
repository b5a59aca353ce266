-- The last fifth of the days with demand, on which models are judged.
SELECT market_day
FROM hourly_demand
WHERE demand_mw IS NOT NULL
GROUP BY market_day
QUALIFY ntile(5) OVER (ORDER BY market_day DESC) = 1
