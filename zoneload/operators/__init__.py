"""Generic, skew-tolerant DataFrame operators with no feed- or pincode-specific logic."""
