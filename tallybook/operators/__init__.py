"""DataFrame-to-DataFrame transformations. Operators do not read input paths or publish output."""
