WITH centres AS (
    SELECT DISTINCT aoi_id, height, width, y, x,
           xmin + (x + 0.5e0) * (xmax - xmin) / width AS lon, ymax - (y + 0.5e0) * (ymax - ymin) / height AS lat
    FROM pixel_readings JOIN area_shapes USING (aoi_id)
), inside AS (
    SELECT aoi_id, height, width, y, x
    FROM centres JOIN area_edges USING (aoi_id)
    WHERE (y1 > lat) != (y2 > lat) AND lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
), means AS (
    SELECT aoi_id, scene_id, count(ndvi) AS n, avg(ndvi) AS shape_mean
    FROM pixel_readings JOIN inside USING (aoi_id, height, width, y, x) GROUP BY ALL
)
SELECT aoi_id, scene_id, event_date, coalesce(n, 0) AS n_inside, shape_mean, mean_value AS box_mean
FROM ndvi_events JOIN area_shapes USING (aoi_id) LEFT JOIN means USING (aoi_id, scene_id)
WHERE kind = 'polygon'
