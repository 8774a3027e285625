"""Preparing text for training language models: cleaning, matching, mixing and counting."""
