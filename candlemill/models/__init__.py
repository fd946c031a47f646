"""Models that estimate the probability of a stock outperforming the benchmark, and their evaluation metrics."""
