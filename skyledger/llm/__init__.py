"""Text corpus preprocessing for language model training.

Operators take documents: rows with an integer ``doc_id`` and a ``text``. Unless documented
otherwise, null text is treated as an empty string, a null id is a valid id and sorts first,
duplicate input rows produce duplicate output rows, and empty input produces empty output. Extra
columns, regardless of name, are either ignored or passed through unchanged.

The rest of the library does not depend on this package.
"""
