"""Operators that prepare text collections for training language models, and the jobs that run them."""
