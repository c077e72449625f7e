"""Text corpus preprocessing for language model training: extraction, filtering, deduplication and tokenisation.

Nothing else in Touchline imports this package. Each operator has its own module, and ``queries`` applies them to the
tables of a store.
"""

from touchline import errors
from touchline.functions.batched import register_pickle_by_value

register_pickle_by_value(__name__)
register_pickle_by_value(errors.__name__)
