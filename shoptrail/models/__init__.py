"""Models trained on the shop's clickstream data."""
