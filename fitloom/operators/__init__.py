"""DataFrame operators for ordering, aggregation, sampling, training and clustering."""
