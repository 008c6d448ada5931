"""DataFrame-to-DataFrame transformations. Operators never publish output tables."""
