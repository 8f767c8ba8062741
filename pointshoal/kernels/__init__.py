"""NumPy kernels that run inside Spark tasks, each on one block of bounded size."""
