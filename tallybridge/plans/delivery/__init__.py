"""Delivery networks: weekly planning, weekly feed ingestion and plan vs. actual review."""
