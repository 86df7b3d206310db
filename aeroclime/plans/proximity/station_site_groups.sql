WITH RECURSIVE links AS (
    SELECT a.station_order AS here, b.station_order AS there
    FROM station_catalog a JOIN station_catalog b ON a.icao = b.icao AND a.icao <> ''
    UNION
    SELECT a.station_order, b.station_order
    FROM placed_stations a JOIN placed_stations b ON b.lat BETWEEN a.lat - 1 AND a.lat + 1
    WHERE 2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
          + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 5
), reached AS (
    SELECT station_order, station_order AS member FROM station_catalog
    UNION
    SELECT station_order, there FROM reached JOIN links ON here = member
)
SELECT station_order, min(member) AS site_id, count(*) AS site_size FROM reached GROUP BY station_order
