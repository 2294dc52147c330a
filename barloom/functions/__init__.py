"""Column expressions for wall-clock time, and the NumPy routines that run inside decomposition tasks."""
