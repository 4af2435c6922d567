"""CSV uploads from field offices, whose headers vary by file."""
