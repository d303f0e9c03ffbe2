"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them."""
