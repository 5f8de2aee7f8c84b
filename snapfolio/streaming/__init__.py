"""Structured Streaming loads and views that keep results current as data lands."""
