"""Forecasting models: seasonal ARIMA per series and gradient-boosted trees pooled
over series, with the recursive multi-day forecast."""
