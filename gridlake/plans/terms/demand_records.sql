-- One record per region and time text of a demand reply.
SELECT response_id, label AS network_region, interval_text,
    last(reading ORDER BY series_no, result_no, point_no) FILTER (metric = 'demand') AS demand,
    last(reading ORDER BY series_no, result_no, point_no) FILTER (metric = 'demand_gross') AS demand_gross
FROM reply_points
WHERE dataset = 'demand'
GROUP BY ALL
