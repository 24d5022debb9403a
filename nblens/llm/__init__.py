"""Operators that prepare documents, conversations and pages for training language models."""
