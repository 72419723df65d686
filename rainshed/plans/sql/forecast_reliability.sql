WITH totals AS (
    SELECT aoi_id, init_date, member_no, date_trunc('month', valid_date)::DATE AS valid_month, sum(rain) AS total
    FROM forecast_increments WHERE NOT dropped AND rain IS NOT NULL GROUP BY ALL
), bars AS (
    SELECT *, avg(tp) OVER (PARTITION BY aoi_id, month(init_date), month_rank ORDER BY year(init_date)
                            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS usual
    FROM forecast_months
), odds AS (
    SELECT aoi_id, init_date, month_rank, valid_month, avg((total < usual - 1e-9)::INT) AS dry_odds
    FROM bars JOIN totals USING (aoi_id, init_date, valid_month) GROUP BY ALL
), outcomes AS (
    SELECT aoi_id, month_start AS valid_month, (tp < avg(tp) OVER other_years - 1e-9)::INT AS was_dry
    FROM area_monthly_rain WHERE n_days > 0
    WINDOW other_years AS (PARTITION BY aoi_id, month(month_start)
                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT month_rank, least(floor(round(dry_odds * 5, 6)), 4)::INT * 20 AS from_percent, count(*) AS n_forecasts,
       avg(dry_odds) AS mean_odds, avg(was_dry) AS dry_share, avg((dry_odds - was_dry) ** 2) AS brier_score
FROM odds JOIN outcomes USING (aoi_id, valid_month)
WHERE dry_odds IS NOT NULL AND was_dry IS NOT NULL
GROUP BY ALL
