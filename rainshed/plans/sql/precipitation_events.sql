SELECT aoi_id, event_date, 'total_precipitation' AS label, observed, blended,
       lead_1, lead_2, lead_3, lead_4, lead_5, lead_6
FROM (SELECT aoi_id, month_start AS event_date, spi AS observed FROM observed_spi)
LEFT JOIN (SELECT aoi_id, init_date AS event_date, spi AS blended FROM blended_spi) USING (aoi_id, event_date)
LEFT JOIN forecast_leads USING (aoi_id, event_date)
