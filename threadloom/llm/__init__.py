"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Unless documented otherwise, an operator returns every input row, including duplicates, with its
output columns added. An input column with the same name as an output column is overwritten, all others
pass through unchanged, and empty input produces empty output.
"""
