SELECT *, mean_at_minimum_mw - mean_all_hours_mw AS shift_mw
FROM (
    SELECT network_region, fueltech, count(*) AS day_count, avg(power_mw) AS mean_at_minimum_mw
    FROM hourly_power JOIN daily_minimums USING (network_region, market_hour)
    WHERE power_mw IS NOT NULL
    GROUP BY ALL
) JOIN (
    SELECT network_region, fueltech, avg(power_mw) AS mean_all_hours_mw FROM hourly_power GROUP BY ALL
) USING (network_region, fueltech)
