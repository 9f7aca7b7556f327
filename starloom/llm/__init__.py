"""Operators that prepare text corpora for training language models.

Documents are passed as a DataFrame with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, null text is treated as empty, empty input produces empty output, other
columns are ignored or passed through, and output columns overwrite input columns of the same name.
Most operators scan their input more than once, so pass a materialized table.
"""
