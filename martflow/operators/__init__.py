"""DataFrame-to-DataFrame building blocks, grouped by subject area."""
