WITH peaks AS (
    SELECT network_region, market_day, hour(market_hour)::INT AS peak_hour, demand_mw AS peak_mw
    FROM hourly_demand
    WHERE peak_hour BETWEEN 16 AND 21 AND demand_mw IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY network_region, market_day ORDER BY demand_mw DESC, market_hour) = 1
), rises AS (
    SELECT earlier.network_region, earlier.market_day, hour(earlier.market_hour) AS from_hour,
        later.demand_mw - earlier.demand_mw AS rise_mw
    FROM hourly_demand AS earlier JOIN hourly_demand AS later
        ON later.network_region = earlier.network_region
        AND later.market_hour = earlier.market_hour + INTERVAL 1 HOUR
)
SELECT network_region, market_day, min_hour, peak_hour, demand_mw AS minimum_mw, peak_mw,
    peak_mw - demand_mw AS ramp_mw,
    max(rise_mw) FILTER (from_hour >= min_hour AND from_hour < peak_hour) AS steepest_rise_mw
FROM daily_minimums
JOIN peaks USING (network_region, market_day)
LEFT JOIN rises USING (network_region, market_day)
GROUP BY ALL
