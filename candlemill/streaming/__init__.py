"""Structured Streaming jobs over the bar topic and the score feed."""
