-- Each edge contributes the part of the cell that lies west of it, in units of the cell's side.
WITH cells AS (
    SELECT *, CASE grid_name WHEN 'rain' THEN 0.05e0 WHEN 'forecast' THEN 0.25e0 END AS side FROM grid_cells
), scaled AS (
    SELECT aoi_id, cell_id, grid_name, turn,
           (x1 - lon) / side + 0.5 AS u1, (y1 - lat) / side + 0.5 AS v1,
           (x2 - lon) / side + 0.5 AS u2, (y2 - lat) / side + 0.5 AS v2
    FROM area_shapes
    JOIN cells ON lon + side > xmin AND lon - side < xmax AND lat + side > ymin AND lat - side < ymax
    JOIN area_edges USING (aoi_id)
    WHERE kind = 'polygon' AND aoi_id IN (SELECT aoi_id FROM area_listing)
), cut AS (
    SELECT *, greatest(least(v1, v2), 0) AS low, least(greatest(v1, v2), 1) AS high,
           list_sort([low, high] || [IF(u1 = u2, low, least(greatest(v1 + (u - u1) * (v2 - v1) / (u2 - u1), low), high))
                                     FOR u IN [0, 1]]) AS stops
    FROM scaled
    WHERE low < high
)
SELECT aoi_id, cell_id, grid_name,
       sum(turn * sign(v2 - v1) * list_sum([
           (stops[i + 1] - stops[i])
           * least(greatest(u1 + ((stops[i] + stops[i + 1]) / 2 - v1) * (u2 - u1) / (v2 - v1), 0), 1)
       FOR i IN [1, 2, 3]])) AS weight
FROM cut
GROUP BY ALL
HAVING weight > 1e-9
