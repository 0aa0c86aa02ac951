"""Statistical models and predictions."""
