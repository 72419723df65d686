-- Every edge of every ring. "turn" is 1 for anticlockwise outlines and clockwise holes, else -1.
WITH parts AS (
    SELECT aoi_id, generate_subscripts(polygons, 1) AS part_no, unnest(polygons) AS rings FROM area_geometries
), rings AS (
    SELECT aoi_id, part_no, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM parts
), ends AS (
    SELECT aoi_id, part_no, ring_no, ring[1][1] AS x0, ring[1][2] AS y0,
           unnest(ring) AS a, unnest(ring[2:] || ring[1:1]) AS b
    FROM rings
), edges AS (
    SELECT * EXCLUDE (a, b), a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2,
           ((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)) / 2 AS triangle
    FROM ends
)
SELECT *, IF((sum(triangle) OVER (PARTITION BY aoi_id, part_no, ring_no) >= 0) = (ring_no = 1), 1, -1) AS turn
FROM edges
