WITH inside AS (
    SELECT aoi_id, cell_id
    FROM area_shapes
    JOIN grid_cells ON grid_name = 'rain' AND lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax
    JOIN area_edges USING (aoi_id)
    WHERE kind = 'polygon' AND aoi_id IN (SELECT aoi_id FROM area_listing)
      AND (y1 > lat) != (y2 > lat) AND lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT aoi_id, obs_date, avg(precip) AS tp, count(precip) AS n_cells
FROM inside JOIN rain_values USING (cell_id)
GROUP BY ALL
