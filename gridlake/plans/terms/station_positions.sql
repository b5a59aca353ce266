-- Where each station last stood.
SELECT station_id, lon, lat
FROM current_observations
WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY observed_utc DESC) = 1
