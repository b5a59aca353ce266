-- The newest version of every demand reading.
SELECT *, count(*) OVER reading AS versions
FROM usable_demand
WINDOW reading AS (PARTITION BY network_region, market_time)
QUALIFY row_number() OVER (
    reading ORDER BY landed_utc DESC, source_file DESC, demand_mw DESC, demand_gross_mw DESC) = 1
