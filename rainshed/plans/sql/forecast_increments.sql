-- Each member's rain per area and step above 0, and whether the member is dropped.
WITH cumulative AS (
    SELECT aoi_id, init_date, member_no, step_days,
           sum(weight * tp ORDER BY cell_id) FILTER (isfinite(tp))
           / sum(weight ORDER BY cell_id) FILTER (isfinite(tp)) AS so_far
    FROM area_cell_weights JOIN forecast_grid USING (cell_id)
    WHERE grid_name = 'forecast' AND step_days >= 0
    GROUP BY ALL
), differences AS (
    SELECT *, so_far - lag(so_far, 1, 0) OVER (PARTITION BY aoi_id, init_date, member_no ORDER BY step_days) AS rain
    FROM cumulative
)
SELECT aoi_id, init_date, member_no, step_days, init_date + 12 + step_days AS valid_date, rain,
       bool_and(coalesce(rain = 0, false)) OVER (PARTITION BY aoi_id, init_date, member_no) AS dropped
FROM differences
WHERE step_days > 0
