"""Reusable, skew-tolerant DataFrame operators: no key's rows have to fit into a single task."""
