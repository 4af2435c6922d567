"""Load and z-score per pincode, and related analyses."""
