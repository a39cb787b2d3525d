"""Models trained on the fact tables: forecasting, recommendations, repeat-purchase propensity and anomaly detection."""
