-- Every forecast month with its climatology's mean and its unguarded score.
SELECT m.*, tp_mean, IF(abs(tp - tp_mean) <= 1e-9, 0, tp - tp_mean) / tp_std AS score
FROM forecast_months m
LEFT JOIN forecast_climatology c ON c.aoi_id = m.aoi_id AND init_month = month(init_date) AND c.month_rank = m.month_rank
