"""streaming of tranchebook."""
