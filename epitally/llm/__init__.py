"""Operators that prepare text for training language models.

Nothing else in the library depends on this package. Its operators take ``documents`` with an
integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as an empty string, and a null ``doc_id`` is passed through like any other;
- duplicate rows are processed like their first occurrence and preserved in the output;
- other columns are neither read nor returned, so their names cannot collide;
- empty input produces an empty result with the usual schema.
"""
