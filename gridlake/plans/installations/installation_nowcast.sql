SELECT postcode, technology, install_month, age_months, capacity_kw AS reported_kw, completeness,
    capacity_kw / completeness AS estimated_kw
FROM current_figures
LEFT JOIN (SELECT * FROM reporting_lag WHERE completeness > 0) USING (technology, age_months)
WHERE provisional
