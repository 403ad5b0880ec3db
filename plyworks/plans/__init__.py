"""End-to-end, restartable batch jobs that read input directories and persist their results."""
