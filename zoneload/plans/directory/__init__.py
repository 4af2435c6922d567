"""The post office directory and the geo master that is built from it."""
