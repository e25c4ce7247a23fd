"""Structured Streaming jobs over the event and order-snapshot landings."""
