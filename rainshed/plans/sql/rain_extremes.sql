WITH valued AS (
    SELECT aoi_id, year(obs_date)::INT AS obs_year, obs_date, tp, round(tp, 6) >= 1 AS wet
    FROM area_daily_rain WHERE tp IS NOT NULL
), marked AS (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY aoi_id, obs_year, wet ORDER BY obs_date))::INT AS run,
           IF(count(*) OVER five = 5, sum(tp) OVER five, NULL) AS five_days
    FROM valued
    WINDOW five AS (PARTITION BY aoi_id, obs_year ORDER BY obs_date RANGE INTERVAL 4 DAYS PRECEDING)
)
SELECT aoi_id, obs_year, count(*) AS n_days, count(*) FILTER (wet) AS wet_days,
       max(IF(wet, 0, run_length))::INT AS longest_dry_spell, max(tp) AS max_1day, max(five_days) AS max_5day
FROM (SELECT *, count(*) OVER (PARTITION BY aoi_id, obs_year, wet, run) AS run_length FROM marked)
GROUP BY ALL
