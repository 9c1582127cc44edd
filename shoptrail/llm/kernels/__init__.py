"""Array kernels that the operators run on one bounded-size batch at a time."""
