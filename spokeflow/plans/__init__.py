"""Read-only analyses. Each has a DataFrame transformation and a query that reads a data directory."""
