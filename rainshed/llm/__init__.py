"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator states otherwise, null text is
treated as empty, texts are not truncated, each input row produces one output row (so duplicates are preserved),
and an empty input produces an empty result. Reports ignore all other columns. Operators that return documents
pass those columns through unchanged, regardless of their names.
"""

from rainshed.session import register_pickle_by_value

register_pickle_by_value(__name__)
