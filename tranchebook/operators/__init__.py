"""operators of tranchebook."""
