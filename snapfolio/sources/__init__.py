"""Readers for stored tables, landed files and saved pages, and the snapshot store."""
