"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

Unless documented otherwise, an operator returns a result for every input row, including duplicates, and an empty
result for empty input. Operators that add columns overwrite input columns of the same name; the others read only
the columns specified by the caller.
"""
