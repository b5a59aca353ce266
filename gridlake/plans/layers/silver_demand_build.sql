SELECT network_region, market_time, market_time - INTERVAL 10 HOUR AS interval_utc, demand_mw,
    demand_gross_mw, source_file, versions
FROM current_demand
