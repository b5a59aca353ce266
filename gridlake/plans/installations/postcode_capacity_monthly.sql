SELECT postcode, technology, install_month, coalesce(capacity_kw, 0) AS added_kw,
    sum(added_kw) OVER (by_month RANGE INTERVAL 11 MONTH PRECEDING) AS trailing_year_kw,
    sum(added_kw) OVER by_month AS cumulative_kw,
    (sum(coalesce(installs, 0)) OVER by_month)::BIGINT AS cumulative_installs, provisional
FROM current_figures
WINDOW by_month AS (PARTITION BY postcode, technology ORDER BY install_month)
