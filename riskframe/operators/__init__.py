"""DataFrame-to-DataFrame transformations that never read from or write to a store."""
