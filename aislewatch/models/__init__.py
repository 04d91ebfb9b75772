"""Models trained on event data: segmentation, prediction, recommendations and anomaly detection."""
