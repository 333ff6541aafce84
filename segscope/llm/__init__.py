"""Preparation of language-model training text: one module per operator, ``jobs`` applies them to tables."""
