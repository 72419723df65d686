-- Each area with every scene that meets its box, and all columns of both.
SELECT a.*, s.*, make_timestamp(epoch_us(acquired_at))::DATE AS scene_date
FROM area_shapes a
JOIN (SELECT DISTINCT * FROM scenes) s
    ON a.xmin <= s.bbox.xmax AND s.bbox.xmin <= a.xmax AND a.ymin <= s.bbox.ymax AND s.bbox.ymin <= a.ymax
WHERE acquired_at IS NOT NULL AND s.bbox.xmin <= s.bbox.xmax AND s.bbox.ymin <= s.bbox.ymax
  AND isfinite(s.bbox.xmin) AND isfinite(s.bbox.xmax) AND isfinite(s.bbox.ymin) AND isfinite(s.bbox.ymax)
