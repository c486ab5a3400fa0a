"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its tokenizers require the ``llm`` extra.
"""

from barsmith.operators.python_tasks import register_pickle_by_value

register_pickle_by_value(__name__)
