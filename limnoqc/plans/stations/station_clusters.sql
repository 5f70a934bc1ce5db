-- Sites, by measuring the distance between every two positions.
WITH RECURSIVE positions AS (
    SELECT loc_id, lat_deg + lat_min / 60 + lat_sec / 3600 AS north,
           -(long_deg + long_min / 60 + long_sec / 3600) AS east
    FROM locations
    WHERE loc_id IS NOT NULL AND north BETWEEN -90 AND 90 AND east BETWEEN -180 AND 180
), neighbours AS (
    SELECT DISTINCT a.loc_id, b.loc_id AS neighbour
    FROM positions a JOIN positions b ON b.north BETWEEN a.north - 0.001 AND a.north + 0.001
    WHERE 2 * 6371000 * asin(least(1, sqrt(
              pow(sin(radians(a.north - b.north) / 2), 2)
              + cos(radians(a.north)) * cos(radians(b.north))
                * pow(sin(radians(a.east - b.east) / 2), 2)))) <= 100
), reached AS (
    SELECT loc_id, neighbour FROM neighbours
    UNION
    SELECT r.loc_id, n.neighbour FROM reached r JOIN neighbours n ON n.loc_id = r.neighbour
)
SELECT loc_id, min(neighbour) AS site_id, count(*) AS site_size FROM reached GROUP BY loc_id
