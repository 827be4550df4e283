"""Models trained on trip and event data."""
