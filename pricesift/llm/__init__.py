"""Text corpus preprocessing for language model training. The rest of the library does not depend on this package.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Row-wise operators append their output columns,
overwriting input columns with the same names. All other operators read only the columns they specify.
"""
