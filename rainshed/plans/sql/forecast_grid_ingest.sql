WITH clean AS (
    SELECT * REPLACE (IF(isfinite(tp), tp, NULL) AS tp) FROM forecast_grid
), marked AS (
    SELECT *, bool_and(coalesce(tp = 0, false)) OVER (PARTITION BY init_date, cell_id, member_no) AS all_zero FROM clean
)
SELECT init_date, count(*) AS n_rows, count(DISTINCT cell_id) AS n_cells, count(DISTINCT member_no) AS n_members,
       count(DISTINCT step_days) AS n_steps, max(step_days) AS last_step,
       n_cells * n_members * n_steps - n_rows AS n_absent, count(*) - count(tp) AS n_missing,
       count(DISTINCT (cell_id, member_no)) FILTER (all_zero) AS n_zero_series
FROM marked
GROUP BY init_date
