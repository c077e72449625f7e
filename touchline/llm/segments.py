"""Batch tokenisation that deduplicates text segments so each distinct segment is encoded only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from touchline.llm.arrays import Ragged


def encode_by_segment(
    texts: Ragged, can_split: np.ndarray, encode: Callable[[list[str]], Ragged]
) -> Ragged:
    """Return the token ids of each text, using ``encode`` to tokenise the list of distinct segments.

    ``can_split[a, b]`` is true if no token spans the adjacent bytes ``a`` and ``b``, so a segment may end between them.
    """
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_split.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = Ragged(data, boundaries).to_binary().dictionary_encode()
    token_ids = encode(
        segments.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
    )
    return token_ids.take(segments.indices.to_numpy()).joined(
        boundaries.searchsorted(texts.offsets)
    )
