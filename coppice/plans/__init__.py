"""End-to-end jobs that combine operators, write tables and artifacts, and update the store."""
