"""Storage layer: atomically published tables and documents, and scratch space on the shared file system."""
