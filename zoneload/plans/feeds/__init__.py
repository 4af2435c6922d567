"""Cleaning, validation and data quality checks for the bulk feeds."""
