SELECT source_file, rule_name, count(*) AS checked, count(*) FILTER (passed IS NOT TRUE) AS violations,
    violations = 0 AS met
FROM (
    SELECT source_file,
        interval_text IN (SELECT interval_text FROM readable_intervals) AS interval_readable,
        network_region IN (SELECT area_code FROM boundaries WHERE layer = 'region') AS region_known,
        fueltech IN (SELECT fueltech FROM fueltechs) AS fueltech_known,
        isfinite(power) AS power_present,
        isfinite(power) AND power >= 0 OR fueltech = 'battery' AS sign_plausible
    FROM power_readings
) UNPIVOT INCLUDE NULLS (
    passed FOR rule_name IN (interval_readable, region_known, fueltech_known, power_present, sign_plausible))
GROUP BY source_file, rule_name
