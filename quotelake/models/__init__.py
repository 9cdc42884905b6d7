"""Models trained on the quotes and the daily table."""
