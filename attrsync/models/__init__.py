"""Models trained on sync data: bonus claim propensity, account segmentation and run anomaly detection."""
