"""Readers and writers for the message log, the landing zone, the gold layer and upsert tables."""
