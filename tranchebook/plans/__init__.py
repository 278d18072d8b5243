"""plans of tranchebook."""
