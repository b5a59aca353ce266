-- Daytime hours with both demands, beside their weather.
SELECT *
FROM hourly_demand JOIN region_weather USING (network_region, market_hour)
WHERE hour(market_hour) BETWEEN 10 AND 15 AND suppression_mw IS NOT NULL
