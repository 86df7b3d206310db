WITH outlines AS (
    SELECT polygon_id, tz_name, unnest(rings) AS ring FROM zone_polygons
), sides AS (
    SELECT polygon_id, tz_name, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM outlines
), containing AS (
    SELECT station_order, tz_name
    FROM station_catalog s
    JOIN sides ON (a.lat > s.lat) <> (b.lat > s.lat)
              AND a.lon + (s.lat - a.lat) * (b.lon - a.lon) / (b.lat - a.lat) > s.lon
    GROUP BY station_order, polygon_id, tz_name
    HAVING count(*) % 2 = 1
)
SELECT station_order, lat, lon, min(tz_name) AS timezone
FROM station_catalog LEFT JOIN containing USING (station_order)
GROUP BY ALL
