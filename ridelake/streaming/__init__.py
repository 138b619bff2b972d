"""Ride-message codecs, topic transports and Structured Streaming jobs."""
