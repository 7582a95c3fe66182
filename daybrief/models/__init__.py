"""Statistical models of report metrics and user behaviour."""
