"""Models trained on event data: scoring, segmentation, forecasting and recommendations."""
