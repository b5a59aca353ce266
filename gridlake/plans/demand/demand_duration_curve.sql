SELECT network_region, pct::INT AS pct, hours,
    demands[greatest(1, (pct * hours + 99) // 100)] AS demand_mw,
    gross_demands[greatest(1, (pct * hours + 99) // 100)] AS demand_gross_mw
FROM (
    SELECT *, unnest(range(101)) AS pct
    FROM (
        SELECT network_region, count(*) AS hours, list(demand_mw ORDER BY demand_mw) AS demands,
            list(demand_gross_mw ORDER BY demand_gross_mw) AS gross_demands
        FROM hourly_demand
        WHERE suppression_mw IS NOT NULL
        GROUP BY ALL
    )
)
