"""Operators that prepare large text, page, chat and vector tables for model training."""
