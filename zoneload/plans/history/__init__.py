"""Load and severity tier changes over time."""
