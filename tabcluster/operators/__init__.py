"""DataFrame operators: profiling, cleaning, feature preparation, clustering and neighbour graphs."""
