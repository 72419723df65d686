-- The areas with usable geometry. A point is one ring of one point.
WITH parsed AS (
    SELECT aoi_id, doc ->> '$.type' AS type, doc -> '$.coordinates' AS coordinates
    FROM (SELECT aoi_id, CASE WHEN json_valid(geometry) THEN geometry::JSON END AS doc FROM areas)
), nested AS (
    SELECT aoi_id, IF(type = 'Point', 'point', 'polygon') AS kind,
           CASE type WHEN 'Point' THEN [[[TRY_CAST(coordinates AS DOUBLE[])]]]
                     WHEN 'Polygon' THEN [TRY_CAST(coordinates AS DOUBLE[][][])]
                     WHEN 'MultiPolygon' THEN TRY_CAST(coordinates AS DOUBLE[][][][]) END AS polygons
    FROM parsed
    WHERE NOT regexp_matches(coordinates::VARCHAR, '["{tfn]')
)
SELECT * FROM nested
WHERE list_bool_and([coalesce(list_bool_and([
          coalesce((kind = 'point' OR len(ring) >= 4)
                   AND list_bool_and([coalesce(len(p) = 2 AND list_count(p) = 2, false) FOR p IN ring]), false)
      FOR ring IN rings]), false) FOR rings IN polygons])
