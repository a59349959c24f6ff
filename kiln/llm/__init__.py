"""Operators for preparing text and vector corpora: search, filters, de-duplication and tokenizing."""
