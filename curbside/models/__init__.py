"""Models trained on trip data for prediction, forecasting, clustering and anomaly detection."""
