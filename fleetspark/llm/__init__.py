"""Preparing text, chat and embedding corpora for language-model training."""
