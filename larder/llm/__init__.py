"""Operators that prepare a text corpus for training a language model.

Nothing else in Larder depends on this subpackage. See ``README.md`` in this directory for usage.
"""
