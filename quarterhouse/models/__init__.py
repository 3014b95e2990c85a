"""Models trained across all series: forecasting, shape clustering and revision risk."""
