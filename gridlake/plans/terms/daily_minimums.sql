-- The daytime hour of lowest demand per region and day.
SELECT *, hour(market_hour)::INT AS min_hour, count(*) OVER region_day AS daytime_hours
FROM hourly_demand
WHERE hour(market_hour) BETWEEN 10 AND 15 AND demand_mw IS NOT NULL
WINDOW region_day AS (PARTITION BY network_region, market_day)
QUALIFY row_number() OVER (region_day ORDER BY demand_mw, market_hour) = 1
