WITH low AS (
    SELECT *, market_hour - to_hours(row_number() OVER (PARTITION BY network_region ORDER BY market_hour)) AS episode
    FROM hourly_demand JOIN (
        SELECT network_region, list(demand_mw ORDER BY demand_mw)[(count(*) + 19) // 20] AS threshold_mw
        FROM hourly_demand
        WHERE demand_mw IS NOT NULL
        GROUP BY ALL
    ) USING (network_region)
    WHERE demand_mw <= threshold_mw
)
SELECT network_region, min(market_hour) AS episode_start, max(market_hour) + INTERVAL 1 HOUR AS episode_end,
    count(*) AS hours, threshold_mw, min(demand_mw) AS lowest_mw,
    sum(threshold_mw - demand_mw) AS shortfall_mwh, sum(suppression_mw) AS suppression_mwh
FROM low
GROUP BY network_region, threshold_mw, episode
