"""Array kernels that operate on a size-limited batch within a Spark task, or on a bounded summary of the corpus."""
