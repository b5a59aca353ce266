-- Installation figures of every release, with their month's age at the latest release.
SELECT *, age_months <= 12 AS provisional
FROM (
    SELECT * REPLACE (
            date_trunc('month', install_month)::DATE AS install_month,
            if(isfinite(capacity_kw), capacity_kw, NULL) AS capacity_kw),
        date_diff('month', install_month, (SELECT max(release_date) FROM installations))::INT AS age_months
    FROM installations
    WHERE postcode IS NOT NULL AND install_month IS NOT NULL
)
