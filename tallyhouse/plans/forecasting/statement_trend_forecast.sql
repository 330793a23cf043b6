SELECT * FROM trend_forecasts
