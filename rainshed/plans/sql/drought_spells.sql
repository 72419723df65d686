WITH dry AS (
    SELECT *, date_diff('month', lag(month_start) OVER (PARTITION BY aoi_id ORDER BY month_start), month_start) AS step
    FROM observed_spi WHERE round(spi, 6) <= -1
), numbered AS (
    SELECT *, count(*) FILTER (step IS DISTINCT FROM 1) OVER (PARTITION BY aoi_id ORDER BY month_start) AS spell FROM dry
)
SELECT aoi_id, min(month_start) AS first_month, max(month_start) AS last_month, count(*)::INT AS n_months,
       -sum(spi) AS severity, min(spi) AS lowest_spi
FROM numbered
GROUP BY aoi_id, spell
