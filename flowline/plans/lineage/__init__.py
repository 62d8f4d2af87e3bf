"""Data lineage: registration and analysis of dataset dependencies."""
