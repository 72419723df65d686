SELECT aoi_id, coalesce(kind, 'unusable') AS kind,
       min(x1) AS xmin, min(y1) AS ymin, max(x1) AS xmax, max(y1) AS ymax,
       sum(turn * triangle) AS surface,
       IF(kind = 'point', xmin, sum(turn * triangle * (x0 + x1 + x2) / 3) / nullif(surface, 0)) AS centroid_x,
       IF(kind = 'point', ymin, sum(turn * triangle * (y0 + y1 + y2) / 3) / nullif(surface, 0)) AS centroid_y
FROM areas
LEFT JOIN area_geometries g USING (aoi_id)
LEFT JOIN area_edges USING (aoi_id)
GROUP BY aoi_id, g.kind
