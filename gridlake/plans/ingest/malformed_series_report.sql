SELECT response_id, series_no, result_no, dataset, metric, result_name, reason,
    coalesce(len([point FOR point IN points IF point IS NOT NULL]), 0) AS points_lost
FROM reply_results
WHERE reason IS NOT NULL
