"""Batch jobs that process folders and stores and are safe to rerun after an interruption."""
