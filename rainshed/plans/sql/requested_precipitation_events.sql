WITH runs AS (
    SELECT run_id, aoi_id, first_date, last_date,
           coalesce(include_outputs, ['back-cast', 'month-offset', 'forecast']) AS outputs
    FROM run_request_plan JOIN run_requests USING (run_id)
    WHERE status = 'ok' AND flow_name = 'precipitation'
), totals AS (
    SELECT run_id, date_trunc('month', obs_date)::DATE AS event_date, coalesce(sum(tp), 0) AS rain,
           sum(tp) FILTER (day(obs_date) <= 12) AS early_rain
    FROM runs JOIN area_daily_rain USING (aoi_id)
    WHERE obs_date BETWEEN first_date AND last_date
    GROUP BY ALL
), scored AS (
    SELECT r.*, t.event_date, t.rain, f.tp AS forecast_tp,
           IF(abs(t.rain - c.tp_mean) <= 1e-9, 0, t.rain - c.tp_mean) / c.tp_std AS own,
           coalesce(v.early_rain, 0) - c.tp_mean * 13 / 30.5 AS excess,
           IF(abs(excess) <= 1e-9, 0, excess) / (c.tp_std * 13 / 30.5) AS so_far,
           (IF(NOT isnan(f.score), f.score, 0) + IF(NOT isnan(so_far), so_far, 0)) / 2 AS mixed,
           IF(f.tp IS NOT NULL AND list_contains(outputs, 'forecast'), t.event_date, NULL) AS lead_date
    FROM runs r
    JOIN totals t ON t.run_id = r.run_id
    LEFT JOIN rain_climatology c ON c.aoi_id = r.aoi_id AND month_no = month(t.event_date)
    LEFT JOIN forecast_raw_scores f
        ON f.aoi_id = r.aoi_id AND init_date = t.event_date AND month_rank = 1 AND init_date >= first_date
    LEFT JOIN totals v ON v.run_id = r.run_id AND v.event_date = valid_month
)
SELECT run_id, s.event_date, s.aoi_id,
       CASE WHEN NOT list_contains(outputs, 'back-cast') THEN NULL WHEN isfinite(own) THEN own
            WHEN isinf(own) THEN IF(own > 0 AND rain > 0, 999, NULL) WHEN rain = 0 THEN 0 END AS observed,
       CASE WHEN NOT list_contains(outputs, 'month-offset') OR forecast_tp IS NULL THEN NULL
            WHEN isfinite(mixed) THEN mixed WHEN isinf(mixed) THEN IF(mixed > 0 AND forecast_tp > 0, 999, NULL)
            WHEN forecast_tp = 0 THEN 0 END AS blended,
       lead_1, lead_2, lead_3, lead_4, lead_5, lead_6
FROM scored s LEFT JOIN forecast_leads l ON l.aoi_id = s.aoi_id AND l.event_date = lead_date
