"""Storage layer: shared file systems, scratch tables, and tables written incrementally in batches."""
