"""End-to-end jobs that combine operators with stored tables."""
