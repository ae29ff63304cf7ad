"""DataFrame transformations for profiling, splitting, joining, ordering and evaluation."""
