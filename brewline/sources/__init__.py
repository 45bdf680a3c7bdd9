"""Readers and writers for the topic, the raw and curated zones, and the serving table."""
