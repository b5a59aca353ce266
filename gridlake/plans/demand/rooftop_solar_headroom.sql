SELECT network_region, date_trunc('month', market_hour)::DATE AS market_month,
    demand_mw / suppression_mw AS growth_share, market_hour AS tightest_hour, demand_mw, suppression_mw,
    count(*) FILTER (demand_mw < 0) OVER region_month AS hours_below_floor
FROM hourly_demand
WHERE hour(market_hour) BETWEEN 10 AND 15 AND suppression_mw > 0
WINDOW region_month AS (PARTITION BY network_region, date_trunc('month', market_hour))
QUALIFY row_number() OVER (region_month ORDER BY growth_share, market_hour) = 1
