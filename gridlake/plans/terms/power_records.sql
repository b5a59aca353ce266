-- One record per point of a power reply.
SELECT response_id, metric, split_part(label, '|', 1) AS network_region,
    label[strpos(label, '|') + 1:] AS fueltech, interval_text, reading AS power
FROM reply_points
WHERE dataset = 'power'
