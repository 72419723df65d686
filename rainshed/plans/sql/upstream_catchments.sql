WITH outlets AS (
    SELECT aoi_id FROM areas WHERE aoi_id NOT IN (SELECT upper_id FROM drainage_pairs)
), ends AS (
    SELECT aoi_id, aoi_id AS outlet_id, 0 AS n_hops FROM outlets
    UNION ALL
    SELECT upper_id, max(aoi_id), count(*) FROM drainage_pairs LEFT JOIN outlets ON aoi_id = lower_id
    GROUP BY upper_id HAVING count(aoi_id) > 0
)
SELECT aoi_id, outlet_id, n_hops::INT AS n_hops,
       (SELECT count(*) FROM drainage_pairs WHERE lower_id = a.aoi_id AND upper_id != lower_id) AS n_upstream
FROM areas a LEFT JOIN ends USING (aoi_id)
