SELECT file_path, line_no, dataset,
    nullif(fields[list_position(names, 'interval')], '') AS interval_text,
    nullif(fields[list_position(names, 'network_region')], '') AS network_region,
    if(dataset = 'power', nullif(fields[list_position(names, 'fueltech')], ''), NULL) AS fueltech,
    if(dataset = 'power', numbers[list_position(names, 'power')], NULL) AS power,
    if(dataset = 'demand', numbers[list_position(names, 'demand')], NULL) AS demand,
    if(dataset = 'demand', numbers[list_position(names, 'demand_gross')], NULL) AS demand_gross
FROM dataset_lines JOIN (
    SELECT file_path, fields AS names
    FROM dataset_lines
    WHERE line_no = 1 AND line_text != expected_header
        AND list_has_all(fields, ['interval', 'network_region'])
        AND (dataset = 'demand' OR list_contains(fields, 'fueltech'))
) USING (file_path)
WHERE is_data
