SELECT file_path, dataset,
    CASE
        WHEN header IS NULL THEN 'empty'
        WHEN header = expected_header THEN 'ok'
        WHEN len(names) = 4 AND list_has_all(names, string_split(expected_header, ',')) THEN 'reordered'
        ELSE 'different'
    END AS header_state,
    coalesce(array_to_string(
        [name FOR name IN string_split(expected_header, ',') IF NOT list_contains(coalesce(names, []), name)],
        ','), '') AS missing_columns,
    data_lines, ragged_lines, bad_number_lines,
    header_state = 'ok' AND ragged_lines = 0 AND bad_number_lines = 0
        OR header_state = 'empty' AND data_lines = 0 AS fits
FROM (
    SELECT file_path, dataset, expected_header,
        max(line_text) FILTER (line_no = 1) AS header,
        max(fields) FILTER (line_no = 1) AS names,
        count(*) FILTER (is_data) AS data_lines,
        count(*) FILTER (is_data AND len(fields) != 4) AS ragged_lines,
        count(*) FILTER (is_data AND len(fields) = 4 AND (
            fields[4] != '' AND numbers[4] IS NULL
            OR dataset = 'demand' AND fields[3] != '' AND numbers[3] IS NULL)) AS bad_number_lines
    FROM dataset_lines
    GROUP BY ALL
)
