-- The runs of hours missing from each power series.
SELECT network_region, fueltech, previous + INTERVAL 1 HOUR AS gap_start, market_hour AS gap_end,
    date_diff('hour', previous, market_hour) - 1 AS missing_hours, position - previous_position - 1 AS null_hours
FROM (
    SELECT *, lag(market_hour) OVER by_hour AS previous, lag(position) OVER by_hour AS previous_position
    FROM (
        SELECT *, row_number() OVER (PARTITION BY network_region, fueltech ORDER BY market_hour) AS position
        FROM hourly_power
    )
    WHERE power_mw IS NOT NULL
    WINDOW by_hour AS (PARTITION BY network_region, fueltech ORDER BY market_hour)
)
WHERE missing_hours > 0
