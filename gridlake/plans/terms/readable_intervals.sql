-- Every readable interval text, with its market time.
SELECT interval_text, written + to_minutes(600 - minutes_ahead) AS market_time
FROM (
    SELECT interval_text,
        try_strptime(interval_text[1:19], '%Y-%m-%dT%H:%M:%S') AS written,
        CASE interval_text[20:]
            WHEN '' THEN 600
            WHEN 'Z' THEN 0
            ELSE if(interval_text[20] = '-', -1, 1)
                * (60 * try_cast(interval_text[21:22] AS INT) + try_cast(interval_text[24:25] AS INT))
        END AS minutes_ahead
    FROM (SELECT interval_text FROM power_readings UNION SELECT interval_text FROM demand_readings)
    WHERE regexp_full_match(interval_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:[0-5]\d)?')
)
WHERE year(written) >= 1 AND abs(minutes_ahead) <= 18 * 60
