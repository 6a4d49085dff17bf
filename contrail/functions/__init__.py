"""Column expressions used across the reports, features and models."""
