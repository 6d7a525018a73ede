"""Data-quality checks and the suite runner."""
