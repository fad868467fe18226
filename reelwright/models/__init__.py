"""Trend, forecasting and segmentation models trained on the film data."""
