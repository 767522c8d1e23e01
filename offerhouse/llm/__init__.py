"""LLM training data preparation: archive processing, filtering, deduplication and tokenization.

Nothing else in the library depends on this package.
"""

from offerhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)
