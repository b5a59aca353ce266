SELECT postcode, technology, coalesce(sum(kw) FILTER (kind = 'native'), 0) AS native_kw,
    coalesce(sum(kw) FILTER (kind = 'moved'), 0) AS moved_kw,
    coalesce(sum(kw) FILTER (kind = 'unmatched'), 0) AS unmatched_kw, coalesce(sum(kw), 0) AS total_kw
FROM (
    SELECT postcode, technology, capacity_kw AS kw, if(edition = 2016, 'unmatched', 'native') AS kind
    FROM current_figures
    WHERE edition != 2016 OR postcode NOT IN (SELECT old_postcode FROM crosswalk_links)
    UNION ALL
    SELECT new_postcode, technology, capacity_kw * share, 'moved'
    FROM current_figures JOIN (
        SELECT *, weight / sum(weight) OVER (PARTITION BY old_postcode) AS share FROM crosswalk_links
    ) ON old_postcode = postcode AND edition = 2016
)
GROUP BY ALL
