WITH days AS (
    SELECT network_region, missing::DATE AS market_day, count(*) AS missing_hours,
        market_day - (row_number() OVER (PARTITION BY network_region ORDER BY market_day))::INT AS run
    FROM (SELECT *, unnest(range(gap_start, gap_end, INTERVAL 1 HOUR)) AS missing FROM power_gaps)
    GROUP BY network_region, market_day
)
SELECT network_region, min(market_day)::TIMESTAMP AS range_start,
    (max(market_day) + 1)::TIMESTAMP AS range_end, count(*) AS days,
    sum(missing_hours)::BIGINT AS missing_series_hours
FROM (
    SELECT *, (row_number() OVER (PARTITION BY network_region, run ORDER BY market_day) - 1) // 32 AS part
    FROM days
)
GROUP BY network_region, run, part
