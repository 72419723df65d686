SELECT aoi_id, date_trunc('month', obs_date)::DATE AS month_start, coalesce(sum(d.tp), 0) AS tp,
       coalesce(sum(d.tp) FILTER (day(obs_date) <= 12), 0) AS first12_tp, count(d.tp) AS n_days
FROM area_daily_rain d
GROUP BY ALL
