"""Prediction, anomaly detection and topic models trained on stored requests."""
