-- Every point of a well named result.
SELECT * EXCLUDE (point), point.ts AS interval_text,
    if(isfinite(point.reading), point.reading, NULL) AS reading
FROM (
    SELECT * EXCLUDE (points), unnest(points) AS point, generate_subscripts(points, 1) AS point_no
    FROM reply_results
    WHERE reason IS NULL
)
WHERE point IS NOT NULL
