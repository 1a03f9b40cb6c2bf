"""Forecasting methods, backtesting, model explainability and the deployable model bundle."""
