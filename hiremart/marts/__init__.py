"""Build and refresh the flat, skills and opportunity marts."""
