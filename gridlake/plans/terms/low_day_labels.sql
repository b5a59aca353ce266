-- Whether each held-out minimum is within the lowest quarter of its region's earlier ones.
SELECT network_region, market_day, threshold_mw, demand_mw <= threshold_mw AS is_low
FROM daily_minimums
JOIN held_out_days USING (market_day)
JOIN (
    SELECT network_region, list(demand_mw ORDER BY demand_mw)[(count(*) + 3) // 4] AS threshold_mw
    FROM daily_minimums ANTI JOIN held_out_days USING (market_day)
    GROUP BY ALL
    HAVING count(*) >= 5
) USING (network_region)
