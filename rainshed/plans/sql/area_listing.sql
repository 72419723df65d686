WITH region_box AS (
    SELECT 8.722675794184317e0 AS west, -27.977835868645567e0 AS south,
           43.35158204418432e0 AS east, -7.779492375505522e0 AS north
), sides AS (
    SELECT *, [(x2 - x1) * (corner[2] - y1) - (y2 - y1) * (corner[1] - x1)
               FOR corner IN [[west, south], [east, south], [east, north], [west, north]]] AS corner_sides
    FROM area_edges, region_box
), meeting AS (
    SELECT aoi_id FROM sides GROUP BY aoi_id
    HAVING bool_or(greatest(x1, x2) >= west AND least(x1, x2) <= east
                   AND greatest(y1, y2) >= south AND least(y1, y2) <= north
                   AND list_min(corner_sides) <= 0 AND list_max(corner_sides) >= 0)
        OR count(*) FILTER ((y1 > south) != (y2 > south) AND west < x1 + (south - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
)
SELECT aoi_id, 'agricultural_area' AS listed_as FROM areas WHERE list_contains(labels, 'agricultural_area')
UNION ALL
SELECT aoi_id, 'basin' FROM areas JOIN meeting USING (aoi_id) WHERE list_contains(labels, 'basin')
