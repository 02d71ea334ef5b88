"""DataFrame transforms: flattening, deduplication, ranking, growth, shares."""
