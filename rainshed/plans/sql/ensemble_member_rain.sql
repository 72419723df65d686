SELECT aoi_id, init_date, member_no, step_days, rain AS tp, valid_date, dropped FROM forecast_increments
