"""DataFrame transformations that remain exact and parallel regardless of key skew."""
