SELECT expectation, action, passed, total - passed AS failed, total = passed AS met, with_region AS rows_stored
FROM (
    SELECT count(*) AS total, count(*) FILTER (network_region != '') AS with_region,
        unnest(['source_known', 'region_present', 'gross_covers_demand']) AS expectation,
        unnest(['fail', 'drop', 'warn']) AS action,
        unnest([
            count(source_file),
            with_region,
            count(*) FILTER (isfinite(demand) AND isfinite(demand_gross) AND demand_gross >= demand)
        ]) AS passed
    FROM demand_readings
)
