"""DataFrame operators: cleaning, features, datasets, ranking, profiling and models."""
