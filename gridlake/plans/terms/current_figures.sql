-- The latest figure per postcode, technology and month.
SELECT *, count(DISTINCT release_date) OVER figure AS releases
FROM all_figures
WINDOW figure AS (PARTITION BY postcode, technology, install_month)
QUALIFY row_number() OVER (
    figure ORDER BY release_date DESC, capacity_kw DESC, installs DESC, edition DESC, source_file DESC) = 1
