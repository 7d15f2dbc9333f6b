"""DataFrame operators of the review workload. Each takes and returns DataFrames."""
