"""Models trained on the activity log: recommendations, churn, segmentation and forecasting."""
