"""DataFrame transforms. Each takes and returns DataFrames and does no I/O."""
