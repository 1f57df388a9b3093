"""Operators that clean, label, deduplicate and tokenise text corpora for training."""
