"""Batch jobs that write tables and exports."""
