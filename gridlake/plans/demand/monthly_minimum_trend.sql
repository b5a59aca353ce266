WITH months AS (
    SELECT network_region, date_trunc('month', market_day)::DATE AS market_month, count(*) AS day_count,
        min(demand_mw) AS lowest_mw, avg(demand_mw) AS mean_minimum_mw,
        avg(suppression_mw) AS mean_suppression_mw
    FROM daily_minimums
    GROUP BY ALL
)
SELECT this.*, this.mean_minimum_mw - last_month.mean_minimum_mw AS month_change_mw,
    this.mean_minimum_mw - last_year.mean_minimum_mw AS year_change_mw
FROM months AS this
LEFT JOIN months AS last_month ON last_month.network_region = this.network_region
    AND last_month.market_month = this.market_month - INTERVAL 1 MONTH
LEFT JOIN months AS last_year ON last_year.network_region = this.network_region
    AND last_year.market_month = this.market_month - INTERVAL 12 MONTH
