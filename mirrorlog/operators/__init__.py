"""DataFrame transformations that operate on keys and the CDC envelope, independent of any table."""
