"""Batch jobs that load and maintain warehouse tables."""
