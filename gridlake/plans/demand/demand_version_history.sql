WITH landings AS (
    SELECT * FROM usable_demand
    QUALIFY row_number() OVER (
        PARTITION BY network_region, market_time, landed_utc
        ORDER BY source_file DESC, demand_mw DESC, demand_gross_mw DESC) = 1
), changes AS (
    SELECT * FROM landings
    WINDOW by_landing AS (PARTITION BY network_region, market_time ORDER BY landed_utc)
    QUALIFY row_number() OVER by_landing = 1
        OR demand_mw IS DISTINCT FROM lag(demand_mw) OVER by_landing
        OR demand_gross_mw IS DISTINCT FROM lag(demand_gross_mw) OVER by_landing
)
SELECT network_region, market_time, (row_number() OVER by_version)::INT AS version_no, demand_mw,
    demand_gross_mw, landed_utc AS valid_from_utc, lead(landed_utc) OVER by_version AS valid_to_utc
FROM changes
WINDOW by_version AS (PARTITION BY network_region, market_time ORDER BY landed_utc)
