"""NumPy kernels that run on bounded-size batches inside Spark tasks."""
