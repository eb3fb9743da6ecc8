"""DataFrame transformations: counting, vectorizing, training, scoring and evaluating."""
