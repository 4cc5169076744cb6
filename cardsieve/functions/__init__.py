"""Shared column expressions for validation rules, parsing and metrics."""
