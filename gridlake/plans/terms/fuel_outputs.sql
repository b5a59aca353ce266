-- All readings of each fuel, per region and over the market.
SELECT network_region, fueltech, list(power_mw) AS readings
FROM current_power
WHERE power_mw IS NOT NULL
GROUP BY fueltech, ROLLUP (network_region)
