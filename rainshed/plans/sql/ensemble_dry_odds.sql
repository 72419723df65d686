WITH totals AS (
    SELECT aoi_id, init_date, member_no, date_trunc('month', valid_date)::DATE AS valid_month, sum(rain) AS total
    FROM forecast_increments WHERE NOT dropped AND rain IS NOT NULL GROUP BY ALL
)
SELECT aoi_id, init_date, month_rank, valid_month, count(total) AS n_members, min(total) AS tp_min,
       median(total) AS tp_median, max(total) AS tp_max, avg((total < tp_mean - 1e-9)::INT) AS dry_odds
FROM forecast_raw_scores LEFT JOIN totals USING (aoi_id, init_date, valid_month)
GROUP BY ALL
