"""DataFrame transformations. The large table is always the first argument."""
