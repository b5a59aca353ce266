-- The lines of power and demand files, split into fields, which are also read as numbers.
SELECT *,
    if(dataset = 'power', 'interval,network_region,fueltech,power',
        'interval,network_region,demand,demand_gross') AS expected_header,
    coalesce(line_no > 1 AND regexp_matches(line_text, '\S'), false) AS is_data,
    [if(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(field AS DOUBLE), NULL)
        FOR field IN fields] AS numbers
FROM (
    SELECT *,
        CASE
            WHEN regexp_matches(file_path, '(^|/)power_region_fueltech_[^/]*\.csv$') THEN 'power'
            WHEN regexp_matches(file_path, '(^|/)demand_region_[^/]*\.csv$') THEN 'demand'
        END AS dataset,
        [regexp_replace(field[2:], '^"([^"]*)"?$', '\1')
            FOR field IN regexp_extract_all(',' || line_text, ',("[^"]*"?|[^,]*)')] AS fields
    FROM landed_lines
)
WHERE dataset IS NOT NULL
