"""Structured Streaming jobs over the ad-click and action streams."""
