WITH shapes AS (
    SELECT s.*, coalesce(list_contains(labels, 'basin'), false) AS is_basin FROM area_shapes s JOIN areas USING (aoi_id)
), holders AS (
    SELECT a.aoi_id, b.aoi_id AS basin_id, b.surface
    FROM shapes a
    JOIN shapes b ON b.is_basin AND b.kind = 'polygon'
        AND a.centroid_x BETWEEN b.xmin AND b.xmax AND a.centroid_y BETWEEN b.ymin AND b.ymax
    JOIN area_edges e ON e.aoi_id = b.aoi_id
    WHERE (y1 > a.centroid_y) != (y2 > a.centroid_y)
      AND a.centroid_x < x1 + (a.centroid_y - y1) * (x2 - x1) / (y2 - y1)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT aoi_id, first(basin_id ORDER BY round(h.surface, 12), basin_id) AS basin_id, count(basin_id) AS n_basins
FROM shapes LEFT JOIN holders h USING (aoi_id)
WHERE NOT is_basin AND centroid_x IS NOT NULL
GROUP BY aoi_id
