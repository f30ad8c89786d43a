"""Restartable jobs that connect operators to storage, each configured by one JSON file."""
