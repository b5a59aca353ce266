-- What settled months had reported at each age, against their final capacity.
SELECT technology, date_diff('month', install_month, release_date)::INT AS age_months,
    count(*) AS snapshots, sum(reported) AS reported_kw, sum(final) AS final_kw,
    sum(reported) / nullif(sum(final), 0) AS completeness
FROM (
    SELECT technology, install_month, release_date, coalesce(sum(stated), 0) AS reported
    FROM (
        SELECT technology, install_month, release_date, postcode, max(capacity_kw) AS stated
        FROM all_figures
        WHERE NOT provisional
        GROUP BY ALL
    )
    GROUP BY ALL
) JOIN (
    SELECT technology, install_month, coalesce(sum(capacity_kw), 0) AS final
    FROM current_figures
    GROUP BY ALL
) USING (technology, install_month)
WHERE date_diff('month', install_month, release_date) BETWEEN 1 AND 12
GROUP BY ALL
