"""Balance history and report comparisons."""
