-- Every version of every demand reading.
SELECT network_region, market_time, landed_utc, source_file,
    if(isfinite(demand), demand, NULL) AS demand_mw,
    if(isfinite(demand_gross), demand_gross, NULL) AS demand_gross_mw
FROM demand_readings JOIN readable_intervals USING (interval_text)
WHERE network_region != ''
