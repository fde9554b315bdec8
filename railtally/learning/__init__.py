"""Delay models, trained on runs before a cutoff date and applied to runs on or after it."""
