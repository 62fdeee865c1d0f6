"""Column expressions shared by the jobs: tokens, lengths, ratings, numbers."""

from quire.functions.numbers import ascii_digits, decimal_text_to_double, id_sort_keys
from quire.functions.ratings import rating_text, sentiment
from quire.functions.text import has_token, text_length, tokenize

__all__ = [
    "ascii_digits", "decimal_text_to_double", "has_token", "id_sort_keys",
    "rating_text", "sentiment", "text_length", "tokenize",
]
