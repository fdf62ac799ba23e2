"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. See README.md in this directory for usage.
"""

from runrate.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
