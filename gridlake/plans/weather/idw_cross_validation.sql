WITH neighbours AS (
    SELECT own.station_id, other.station_id AS neighbour,
        2 * 6371 * asin(sqrt(
            sin(radians(other.lat - own.lat) / 2) ^ 2
            + cos(radians(own.lat)) * cos(radians(other.lat)) * sin(radians(other.lon - own.lon) / 2) ^ 2)) AS km,
        min(km) OVER (PARTITION BY own.station_id) AS nearest_km
    FROM station_positions AS own JOIN station_positions AS other ON own.station_id != other.station_id
    QUALIFY row_number() OVER (PARTITION BY own.station_id ORDER BY km, neighbour) <= 3
), temps AS (
    SELECT station_id, date_trunc('hour', market_time) AS market_hour, avg(temp_c) AS temp_c
    FROM current_observations
    WHERE temp_c IS NOT NULL
    GROUP BY ALL
), estimates AS (
    SELECT neighbours.station_id, nearest_km, market_hour,
        coalesce(avg(temp_c) FILTER (km <= 0.001), sum(temp_c / km ^ 2) / sum(1 / km ^ 2)) AS estimate
    FROM neighbours JOIN temps ON temps.station_id = neighbour
    GROUP BY ALL
)
SELECT station_id, nearest_km, count(*) AS hours, avg(estimate - temp_c) AS bias_c,
    avg(abs(estimate - temp_c)) AS mae_c, sqrt(avg((estimate - temp_c) ^ 2)) AS rmse_c
FROM estimates JOIN temps USING (station_id, market_hour)
GROUP BY ALL
