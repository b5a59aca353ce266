"""Demand models: forecasting, low-demand risk, weather sensitivity and daily profile clustering."""
