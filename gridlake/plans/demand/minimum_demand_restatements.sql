WITH first_versions AS (
    SELECT * FROM usable_demand
    WHERE hour(market_time) BETWEEN 10 AND 15
    QUALIFY row_number() OVER (
        PARTITION BY network_region, market_time
        ORDER BY landed_utc, source_file DESC, demand_mw DESC, demand_gross_mw DESC) = 1
), first_minimums AS (
    SELECT network_region, market_time::DATE AS market_day, hour(market_time)::INT AS first_min_hour,
        round(avg(demand_mw), 6) AS first_demand_mw
    FROM first_versions
    WHERE demand_mw IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY network_region, market_day ORDER BY first_demand_mw, first_min_hour) = 1
)
SELECT network_region, market_day, first_min_hour, min_hour, first_demand_mw, demand_mw,
    demand_mw - first_demand_mw AS change_mw
FROM first_minimums FULL JOIN daily_minimums USING (network_region, market_day)
WHERE first_min_hour IS DISTINCT FROM min_hour OR first_demand_mw IS DISTINCT FROM demand_mw
