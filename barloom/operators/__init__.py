"""DataFrame algorithms shared across jobs."""
