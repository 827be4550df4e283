"""Data sources and sinks: input tables, trip files, event logs and stored results."""
