"""Idempotent job entry points that read the inputs and write to a store."""
