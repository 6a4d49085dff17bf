"""Whole jobs built from the operators: reports, feature tables and models."""
