-- The newest delivery of every observation.
SELECT * FROM weather_deliveries WHERE recency = 1
