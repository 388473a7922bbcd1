"""Prepare collected text as training data for language models.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- each input row produces one output row, so duplicates are preserved and empty input produces empty output;
- a null ``doc_id`` passes through and compares as neither less than nor greater than any other id;
- extra columns may have any name. An operator's documented output columns overwrite input columns of the same name.
"""
