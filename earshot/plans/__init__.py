"""Batch jobs over a store. Each job updates the store in a single transaction and is idempotent."""
