-- The held-out hours that get a forecast, with their demand and that of a day earlier.
SELECT this.network_region, this.market_hour, this.demand_mw AS actual_mw, earlier.demand_mw AS naive_mw
FROM hourly_demand AS this
JOIN held_out_days USING (market_day)
JOIN hourly_demand AS earlier ON earlier.network_region = this.network_region
    AND earlier.market_hour = this.market_hour - INTERVAL 24 HOUR
WHERE actual_mw IS NOT NULL AND naive_mw IS NOT NULL
