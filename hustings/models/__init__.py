"""Statistical models for probabilities, uncertainty, bias, strength, smoothing and forecasting."""
