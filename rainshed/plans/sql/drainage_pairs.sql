-- Each area with every area that following its links reaches.
WITH RECURSIVE links AS (
    SELECT aoi_id, drains_to FROM areas WHERE drains_to IN (SELECT aoi_id FROM areas)
), pairs AS (
    SELECT aoi_id AS upper_id, drains_to AS lower_id FROM links
    UNION
    SELECT upper_id, drains_to FROM pairs JOIN links ON aoi_id = lower_id
)
SELECT * FROM pairs
