"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package.
"""

from tallyhouse.session import pickle_module_by_value

pickle_module_by_value(__name__)
