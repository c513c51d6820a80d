"""Preparing text for training language models: cleaning, de-duplicating, scoring and encoding documents."""
