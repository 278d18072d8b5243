"""functions of tranchebook."""
