WITH candidates AS (
    SELECT * FROM filled_daytime
    QUALIFY bool_or(is_known) OVER (PARTITION BY market_day, hour)
), totals AS (
    SELECT market_day, hour AS min_hour, sum(demand_mw) AS demand_mw, count(*) AS regions,
        count(*) FILTER (NOT is_known) AS filled_regions, sum(own_minimum_mw) AS own_minimums_mw
    FROM (SELECT *, min(demand_mw) OVER (PARTITION BY network_region, market_day) AS own_minimum_mw FROM candidates)
    GROUP BY ALL
)
SELECT *, demand_mw - own_minimums_mw AS diversity_mw
FROM totals
QUALIFY row_number() OVER (PARTITION BY market_day ORDER BY round(demand_mw, 6), min_hour) = 1
