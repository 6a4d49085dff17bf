"""Readers for the flight tables and raw on-time CSV lines."""
