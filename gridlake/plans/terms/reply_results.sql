-- Every result of a successful reply, with what is wrong with its name, if anything.
SELECT * EXCLUDE (result), result.result_name AS result_name, result.points AS points,
    result.result_name[length(metric) + 2:] AS label,
    CASE
        WHEN NOT coalesce(starts_with(result.result_name, metric || '_'), false) THEN 'no_prefix'
        WHEN dataset = 'power' AND NOT contains(label, '|') THEN 'no_pipe'
    END AS reason
FROM (
    SELECT * EXCLUDE (one), one.metric AS metric, unnest(one.results) AS result,
        generate_subscripts(one.results, 1)::INT AS result_no
    FROM (
        SELECT response_id, dataset, fetched_utc, unnest(series) AS one,
            generate_subscripts(series, 1)::INT AS series_no
        FROM api_responses
        WHERE http_status = 200 AND dataset IN ('power', 'demand')
    )
)
WHERE result IS NOT NULL
