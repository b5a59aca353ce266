SELECT *, solar_installs / nullif(dwellings, 0) AS penetration, solar_kw / nullif(dwellings, 0) AS kw_per_dwelling
FROM (
    SELECT postcode, dwellings, coalesce(sum(installs), 0)::BIGINT AS solar_installs,
        coalesce(sum(capacity_kw), 0) AS solar_kw
    FROM (
        SELECT postcode, sum(if(dwellings > 0, dwellings, 0))::BIGINT AS dwellings
        FROM dwelling_blocks
        WHERE postcode IS NOT NULL
        GROUP BY ALL
    ) LEFT JOIN (SELECT * FROM current_figures WHERE technology = 'solar') USING (postcode)
    GROUP BY ALL
)
