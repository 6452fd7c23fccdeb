"""Batch jobs that compose operators and write tables and reports. Each is safe to rerun after an interruption."""
