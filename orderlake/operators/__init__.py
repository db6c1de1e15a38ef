"""orderlake."""
