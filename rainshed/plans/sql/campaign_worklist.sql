SELECT aoi_id, row_number() OVER (ORDER BY aoi_id) AS list_position, aoi_id::VARCHAR AS run_name,
       DATE '1993-01-01' AS first_date, DATE '2020-12-31' AS last_date, list_position > 1000 AS to_run
FROM (SELECT DISTINCT aoi_id FROM area_listing)
