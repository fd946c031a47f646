-- The benchmark's curve over all history.
SELECT * EXCLUDE period FROM ${benchmark_curves} WHERE period = 'all'
