"""Batch jobs that modify a store: loading, training, publishing and serving."""
