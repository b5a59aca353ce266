SELECT ['fuel', 'group', 'region', 'market'][1 + bit_count(grouping(network_region, fueltech_group, fueltech))]
        AS rollup_level,
    network_region, fueltech_group, fueltech, sum(power_mw) AS energy_mwh, count(*) AS series_hours
FROM (
    SELECT network_region, fueltech, coalesce(fueltech_group, 'unmapped') AS fueltech_group, power_mw
    FROM hourly_power LEFT JOIN fueltechs USING (fueltech)
    WHERE power_mw IS NOT NULL
)
GROUP BY ROLLUP (network_region, fueltech_group, fueltech)
