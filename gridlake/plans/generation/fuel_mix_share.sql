SELECT *,
    sum(energy_mwh) OVER (
        PARTITION BY network_region, fueltech ORDER BY market_day RANGE INTERVAL 6 DAY PRECEDING) AS trailing_mwh,
    sum(energy_mwh) OVER (
        PARTITION BY network_region ORDER BY market_day RANGE INTERVAL 6 DAY PRECEDING) AS region_trailing_mwh,
    trailing_mwh / nullif(region_trailing_mwh, 0) AS share
FROM (
    SELECT network_region, fueltech, market_hour::DATE AS market_day,
        sum(if(power_mw > 0, power_mw, 0)) AS energy_mwh
    FROM hourly_power
    GROUP BY ALL
)
