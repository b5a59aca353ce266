-- The newest version of every power reading.
SELECT *, count(*) OVER reading AS versions
FROM usable_power
WINDOW reading AS (PARTITION BY network_region, fueltech, market_time)
QUALIFY row_number() OVER (reading ORDER BY landed_utc DESC, source_file DESC, power_mw DESC) = 1
