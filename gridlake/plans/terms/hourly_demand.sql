-- Mean demand per region and hour, with its suppression.
SELECT *, market_hour::DATE AS market_day, demand_gross_mw - demand_mw AS suppression_mw
FROM (
    SELECT network_region, date_trunc('hour', market_time) AS market_hour,
        round(avg(demand_mw), 6) AS demand_mw, round(avg(demand_gross_mw), 6) AS demand_gross_mw
    FROM current_demand
    GROUP BY ALL
)
