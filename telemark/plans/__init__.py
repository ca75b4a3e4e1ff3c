"""Reusable DataFrame patterns that are resilient to data skew."""
