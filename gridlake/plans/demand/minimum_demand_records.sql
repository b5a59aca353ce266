SELECT network_region, market_day, min_hour, demand_mw, suppression_mw,
    lag(demand_mw) OVER by_day AS previous_record_mw,
    (market_day - lag(market_day) OVER by_day)::INT AS days_since_record
FROM daily_minimums AS today
WHERE NOT EXISTS (
    SELECT 1 FROM daily_minimums AS earlier
    WHERE earlier.network_region = today.network_region AND earlier.market_day < today.market_day
        AND earlier.demand_mw <= today.demand_mw)
WINDOW by_day AS (PARTITION BY network_region ORDER BY market_day)
