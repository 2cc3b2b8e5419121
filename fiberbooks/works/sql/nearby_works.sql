WITH texts AS (
    SELECT card_id, replace(geo, ' ', '') AS place FROM (${latest_descriptions})
), points AS (
    SELECT card_id, try_cast(split_part(place, ',', 1) AS DOUBLE) AS lat, try_cast(split_part(place, ',', 2) AS DOUBLE) AS lon
    FROM texts
    WHERE regexp_full_match(place, '-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?') AND abs(lat) <= 90 AND abs(lon) <= 180
)
SELECT
    a.card_id AS card_id_a,
    b.card_id AS card_id_b,
    2 * 6371000 * asin(least(1, sqrt(abs(
        sin(radians(b.lat - a.lat) / 2) ^ 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    )))) AS distance_m
FROM points a JOIN points b ON a.card_id < b.card_id
WHERE distance_m <= 500
