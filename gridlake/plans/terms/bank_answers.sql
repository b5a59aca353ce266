-- The answers to the question bank, straight from the input tables.
SELECT 'record_low' AS question_id, network_region AS subject,
    first(market_day ORDER BY demand_mw, market_day) AS period, min(demand_mw) AS value
FROM daily_minimums GROUP BY ALL
UNION ALL (
    SELECT 'most_suppressed_regions', network_region, NULL, sum(suppression_mw) / sum(demand_gross_mw)
    FROM daily_minimums GROUP BY ALL ORDER BY 4 DESC LIMIT 5)
UNION ALL
    SELECT 'negative_demand_days', network_region, date_trunc('month', market_day)::DATE, count(*)
    FROM daily_minimums WHERE demand_mw < 0 GROUP BY ALL
UNION ALL
    SELECT 'minimum_by_month', network_region, date_trunc('month', market_day)::DATE, avg(demand_mw)
    FROM daily_minimums GROUP BY ALL
UNION ALL
    SELECT 'worst_weather',
        if(cloud_pct < 25, 'clear', if(cloud_pct < 75, 'mixed', 'overcast'))
            || ' and ' || if(temp_c < 15, 'cold', if(temp_c < 25, 'mild', 'hot')),
        NULL, sum(suppression_mw) / sum(demand_gross_mw)
    FROM daily_minimums JOIN region_weather USING (network_region, market_hour)
    WHERE cloud_pct IS NOT NULL AND temp_c IS NOT NULL GROUP BY ALL
UNION ALL
    SELECT 'weekend_effect', network_region, NULL,
        avg(demand_mw) FILTER (isodow(market_day) < 6) - avg(demand_mw) FILTER (isodow(market_day) >= 6) AS mw
    FROM daily_minimums GROUP BY ALL HAVING mw IS NOT NULL
UNION ALL
    SELECT 'rooftop_share', network_region, date_trunc('month', market_hour)::DATE,
        sum(power_mw) FILTER (fueltech = 'solar_rooftop') / sum(power_mw) AS part
    FROM hourly_power GROUP BY ALL HAVING part IS NOT NULL
UNION ALL
    SELECT 'incomplete_months', network_region, date_trunc('month', market_hour)::DATE,
        count(demand_mw) / count(DISTINCT market_hour::DATE) / 24 AS part
    FROM (SELECT * FROM hourly_demand UNION ALL BY NAME SELECT * FROM hourly_power)
    GROUP BY ALL HAVING part < 0.95
UNION ALL
    SELECT 'top_' || technology || '_postcodes', postcode, NULL, coalesce(sum(capacity_kw), 0) AS kw
    FROM current_figures WHERE technology IN ('solar', 'battery') GROUP BY technology, postcode
    QUALIFY row_number() OVER (PARTITION BY technology ORDER BY kw DESC, postcode) <= 10
UNION ALL
    SELECT 'installation_trend', technology, date_trunc('year', install_month)::DATE,
        coalesce(sum(capacity_kw), 0)
    FROM current_figures GROUP BY ALL HAVING NOT bool_or(provisional)
