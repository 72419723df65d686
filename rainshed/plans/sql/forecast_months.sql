WITH totals AS (
    SELECT aoi_id, init_date, date_trunc('month', valid_date)::DATE AS valid_month, coalesce(sum(tp), 0) AS tp
    FROM ensemble_mean_rain GROUP BY ALL
)
SELECT aoi_id, init_date, (rank() OVER (PARTITION BY aoi_id, init_date ORDER BY valid_month))::INT AS month_rank,
       valid_month, tp
FROM totals
QUALIFY month_rank <= 7
