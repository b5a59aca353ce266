SELECT postcode, technology, install_month, capacity_kw, installs, edition, release_date, releases, provisional
FROM current_figures
