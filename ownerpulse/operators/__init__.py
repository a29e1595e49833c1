"""DataFrame-to-DataFrame analytics operators."""
