"""Batch jobs that read and write directories. Every job is safe to rerun."""
