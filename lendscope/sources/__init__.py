"""Table readers, writers and synthetic data generators."""
