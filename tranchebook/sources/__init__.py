"""sources of tranchebook."""
