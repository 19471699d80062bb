"""Batch jobs for payment scoring. They take input DataFrames and output paths."""
