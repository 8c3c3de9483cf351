"""Forecasting, estimation, segmentation and recommendation models trained on sales data."""
