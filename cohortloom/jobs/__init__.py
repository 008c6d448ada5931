"""Batch jobs that maintain warehouse tables. Each job is safe to rerun or restart."""
