SELECT *, battery_kw / nullif(solar_kw, 0) AS battery_to_solar,
    rank() OVER (ORDER BY battery_kw DESC) AS capacity_rank
FROM (
    SELECT postcode, min(install_month) FILTER (technology = 'battery') AS first_month,
        coalesce(sum(installs) FILTER (technology = 'battery'), 0)::BIGINT AS battery_installs,
        round(coalesce(sum(capacity_kw) FILTER (technology = 'battery'), 0), 6) AS battery_kw,
        round(coalesce(sum(capacity_kw) FILTER (technology = 'solar'), 0), 6) AS solar_kw
    FROM current_figures
    GROUP BY ALL
)
WHERE first_month IS NOT NULL
