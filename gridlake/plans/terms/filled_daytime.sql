-- Every daytime hour of each region between its first and last day, with unknown demand filled linearly.
WITH known AS (
    SELECT network_region, market_hour, demand_mw FROM hourly_demand WHERE demand_mw IS NOT NULL
), wanted AS (
    SELECT network_region, unnest(range(
        date_trunc('day', min(market_hour)), date_trunc('day', max(market_hour)) + INTERVAL 1 DAY, INTERVAL 1 HOUR
    )) AS market_hour
    FROM known
    GROUP BY network_region
)
SELECT wanted.network_region, wanted.market_hour::DATE AS market_day, hour(wanted.market_hour)::INT AS hour,
    coalesce(earlier.market_hour = wanted.market_hour, false) AS is_known,
    coalesce(
        earlier.demand_mw + (later.demand_mw - earlier.demand_mw)
            * date_diff('hour', earlier.market_hour, wanted.market_hour)
            / date_diff('hour', earlier.market_hour, later.market_hour),
        earlier.demand_mw, later.demand_mw) AS demand_mw
FROM wanted
    ASOF LEFT JOIN known AS earlier
        ON wanted.network_region = earlier.network_region AND wanted.market_hour >= earlier.market_hour
    ASOF LEFT JOIN known AS later
        ON wanted.network_region = later.network_region AND wanted.market_hour < later.market_hour
WHERE hour(wanted.market_hour) BETWEEN 10 AND 15
