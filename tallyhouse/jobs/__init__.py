"""Scheduled jobs that ingest deliveries and update stored tables."""
