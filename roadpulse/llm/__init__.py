"""Preparing text collections for language-model training, one operator per module."""
