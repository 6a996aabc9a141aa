"""Operators that prepare a text corpus for training language models.

Input DataFrames need ``doc_id`` and ``text`` columns unless documented otherwise. Nothing else in
newsweir depends on this package.
"""
