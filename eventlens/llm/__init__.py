"""Operators for preparing language-model training text: deduplication, filtering, labelling and encoding."""
