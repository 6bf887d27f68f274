"""Operators for preparing language-model training data: cleaning, de-duplication, scoring and tokenizing."""
