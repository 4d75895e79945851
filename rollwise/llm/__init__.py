"""Preparation of text, chat and embedding tables for language-model training."""
