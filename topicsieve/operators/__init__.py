"""DataFrame transforms that the jobs are built from."""
