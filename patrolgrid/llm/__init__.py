"""Preparation of text corpora for language-model training: cleaning, de-duplication,
screening, tokenization and packing of documents, web pages and conversations."""
