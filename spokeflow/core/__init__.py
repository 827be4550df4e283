"""Domain logic shared by all jobs: trips, events, event pairing and station views."""
