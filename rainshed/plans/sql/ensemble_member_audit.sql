SELECT aoi_id, init_date, member_no, count(*) AS n_steps, count(*) - count(rain) AS n_missing,
       count(*) FILTER (rain < -1e-9) AS n_negative, coalesce(sum(rain), 0) AS total_tp, dropped
FROM forecast_increments
GROUP BY ALL
