"""SuperMinHash signatures of sets of 64-bit elements, many documents at a time.

Every element walks through a random permutation of the signature's
places, one place a step, and offers the value `step + fraction` there;
a place keeps the least offer. Since each element visits each place once,
the places are negatively correlated and the estimate varies less than
with independent hashes. Once all places of a document hold values below
the next step, later offers can't win and the document is done, so large
sets need a single step.
"""

from __future__ import annotations

import numpy as np

from ordermart.llm.text import mix, prefix_hashes, span_hashes

_STEP = 0xD1B54A32D192ED03


def signatures(elements: np.ndarray, firsts: np.ndarray, places: int) -> np.ndarray:
    """One row of `places` values for each document; an empty set's row holds the largest value.

    `elements` are the distinct elements of all documents one after the
    other, `firsts` where each document's begin, with the end as last entry.
    """
    documents = len(firsts) - 1
    result = np.full(documents * places, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(documents), np.diff(firsts))
    order: np.ndarray | None = None
    for step in range(places):
        draw = mix(elements + np.uint64((step + 1) * _STEP & (1 << 64) - 1))
        chosen = step + (((draw & np.uint64(0xFFFFFFFF)) * np.uint64(places - step)) >> np.uint64(32)).astype(np.int64)
        offer = (np.uint64(step) << np.uint64(32)) | (draw >> np.uint64(32))
        if order is None:
            place = chosen
        else:
            rows = np.arange(len(elements))
            place = order[rows, chosen].astype(np.int64)
            order[rows, chosen] = order[:, step]
        np.minimum.at(result, owner * places + place, offer)
        worst = result.reshape(documents, places).max(axis=1)
        going = (worst >= np.uint64(step + 1) << np.uint64(32))[owner]
        if not going.any():
            break
        if order is None:
            order = np.tile(np.arange(places, dtype=np.uint16), (int(going.sum()), 1))
            order[np.arange(len(order)), chosen[going]] = 0
        else:
            order = order[going]
        elements, owner = elements[going], owner[going]
    return result.reshape(documents, places)


def bands(signature: np.ndarray, rows: int) -> np.ndarray:
    """Hashes of consecutive groups of `rows` places, each mixed with the band's number."""
    documents, places = signature.shape
    count = places // rows
    prefix = prefix_hashes(mix(signature).reshape(-1))
    starts = np.arange(documents * count) * rows
    return mix(span_hashes(prefix, starts, starts + rows).reshape(documents, count) + np.arange(count, dtype=np.uint64))
