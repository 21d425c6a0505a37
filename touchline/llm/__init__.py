"""Preparation of language-model training data: filtering, near-duplicate removal, masking of
personal data, source mixing, packing, text extraction from web pages, and vector search."""
