"""Readers and writers: tables, raw CSV files, saved models, the registry and the run log."""
