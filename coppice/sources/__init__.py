"""Readers and writers for tables, data folders, the run store and model artifacts."""
