"""DataFrame operators for profiling, feature preparation, sampling and evaluation."""
