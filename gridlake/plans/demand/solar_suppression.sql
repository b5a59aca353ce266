SELECT network_region, market_hour, demand_mw, demand_gross_mw, suppression_mw,
    suppression_mw / nullif(demand_gross_mw, 0) AS suppression_share
FROM hourly_demand
