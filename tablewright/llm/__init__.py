"""Operators that turn a raw corpus into training data for language models."""

from tablewright.session import register_pickle_by_value

register_pickle_by_value(__name__)
