"""Map layers and spatial analyses."""
