"""Models trained on the data products: calibration, rain regimes, drought outlook and water predictors."""
