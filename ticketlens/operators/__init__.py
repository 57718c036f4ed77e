"""DataFrame-in, DataFrame-out operators of the ticket model."""
