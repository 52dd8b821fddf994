"""Models for order classification, segmentation, forecasting, recommendations, anomalies and effect estimation."""
