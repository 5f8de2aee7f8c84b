"""End-to-end jobs: each reads the tables of a folder and returns one result."""
