"""Fitted model components and their persistence: preprocessing, isolation forest, surrogate model and score bands."""
