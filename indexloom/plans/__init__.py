"""Batch jobs that modify a stored index: rebuilds, live writes, repairs and rollbacks."""
