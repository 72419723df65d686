WITH usual AS (
    SELECT aoi_id, month(month_start) AS month_no, round(avg(tp), 6) AS rain
    FROM area_monthly_rain WHERE n_days > 0 GROUP BY ALL
), driest AS (
    SELECT aoi_id, first(month_no ORDER BY rain, month_no) AS month_no FROM usual GROUP BY aoi_id
), days AS (
    SELECT aoi_id, obs_date, tp, coalesce(month_no, 1) AS first_month,
           make_date(year(obs_date) - (month(obs_date) < first_month)::INT, first_month, 1) AS year_start
    FROM area_daily_rain LEFT JOIN driest USING (aoi_id)
), anomalies AS (
    SELECT *, tp - avg(tp) OVER (PARTITION BY aoi_id, year_start) AS anomaly FROM days WHERE tp IS NOT NULL
), accumulated AS (
    SELECT *, sum(anomaly) OVER (PARTITION BY aoi_id, year_start ORDER BY obs_date) AS surplus,
           round(surplus - anomaly, 6) AS surplus_before
    FROM anomalies
), gains AS (
    SELECT *, round(surplus - min(surplus_before) OVER (PARTITION BY aoi_id, year_start ORDER BY obs_date), 6) AS gain
    FROM accumulated
), ends AS (
    SELECT aoi_id, year_start, first(obs_date ORDER BY gain DESC, obs_date) AS end_date
    FROM gains WHERE gain > 0 GROUP BY aoi_id, year_start
), seasons AS (
    SELECT aoi_id, year_start, first(obs_date ORDER BY surplus_before, obs_date) AS onset_date, end_date
    FROM accumulated JOIN ends USING (aoi_id, year_start)
    WHERE obs_date <= end_date GROUP BY aoi_id, year_start, end_date
)
SELECT aoi_id, year_start, onset_date, end_date, (end_date - onset_date + 1)::INT AS length_days,
       sum(tp) FILTER (obs_date BETWEEN onset_date AND end_date) AS season_tp, sum(tp) AS year_tp, count(tp) AS n_days,
       CASE WHEN n_days = 0 THEN 'no_data' WHEN end_date IS NULL THEN 'no_season'
            WHEN n_days < 330 THEN 'partial' ELSE 'ok' END AS status
FROM days LEFT JOIN seasons USING (aoi_id, year_start)
GROUP BY aoi_id, year_start, onset_date, end_date
