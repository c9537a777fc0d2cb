"""DataFrame transformations for cleaning, profiling, aggregation, encoding and evaluation."""
