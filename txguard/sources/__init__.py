"""Readers for the input tables, and loaders that parse raw JSON and CSV text into typed payment records."""
