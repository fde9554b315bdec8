"""Punctuality, operations, delay cause and route analytics on the current version of each run."""
