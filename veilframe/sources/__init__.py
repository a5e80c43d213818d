"""Data sources and storage: API clients, response parsing, files and tables."""
