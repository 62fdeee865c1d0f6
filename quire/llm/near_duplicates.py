"""Groups of near-duplicate texts: SuperMinHash signatures, banding, exact verification.

A text becomes its set of distinct word shingles (64-bit hashes), and
SuperMinHash gives every set a signature.  Each shingle visits the signature's
positions in an order of its own, in one random rank per turn, and a text stops
as soon as no later turn can lower a position.  Texts that agree on a band of
positions are compared on their full sets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.hashing import mix
from quire.llm.set_links import similar_groups

POSITIONS = 128  # a power of two
BAND_ROWS = 4    # at similarity 0.8, 32 bands of 4 miss a pair with probability 5e-8


def super_minhash(elements: np.ndarray, owner: np.ndarray, owners: int, positions: int = POSITIONS) -> np.ndarray:
    """Signatures (owners x positions) of sets given as distinct ``elements`` with their ``owner``.

    The rank of turn j lies in [j, j + 1), so a set is finished once every
    position holds a rank below the next turn.
    """
    ranks = np.full(owners * positions, np.iinfo(np.uint32).max, dtype=np.uint32)
    h = mix(elements)
    first = h & np.uint64(positions - 1)
    stride = (h >> np.uint64(20)) & np.uint64(positions - 1) | np.uint64(1)
    salts = mix(np.arange(1, positions + 1, dtype=np.uint64))
    for turn in range(positions):
        if len(elements) == 0:
            break
        at = ((first + np.uint64(turn) * stride) & np.uint64(positions - 1)).astype(np.int64)
        noise = mix(elements + salts[turn]) >> np.uint64(40)
        np.minimum.at(ranks, owner * positions + at, noise.astype(np.uint32) | np.uint32(turn << 24))
        open_sets = ranks.reshape(owners, positions).max(axis=1) >> 24 > turn
        stay = open_sets[owner]
        if not stay.all():
            elements, owner, first, stride = elements[stay], owner[stay], first[stay], stride[stay]
    return ranks.reshape(owners, positions)


def _bands(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit hash per band of each signature."""
    n, positions = signatures.shape
    rows = signatures.reshape(n, positions // BAND_ROWS, BAND_ROWS).astype(np.uint64)
    h = np.tile(np.arange(1, positions // BAND_ROWS + 1, dtype=np.uint64), (n, 1))
    for k in range(BAND_ROWS):
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return h.view(np.int64)


def _buckets(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    counts = [len(s) for s in sets]
    bands = _bands(super_minhash(np.concatenate(sets), np.repeat(np.arange(len(sets)), counts), len(sets)))
    return bands.ravel(), np.arange(len(sets) + 1) * bands.shape[1]


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id, kept): each text's group of near-duplicates.

    Texts are linked if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``percent`` %; words are lower-cased (A-Z)
    runs without ASCII white space.  ``component_id`` is the smallest id that
    links reach, and ``kept`` marks the row that bears it.  NULL, empty and
    blank texts have no shingles and are linked with nothing.  Ids are
    distinct integers; a row without an id is a group of its own with a NULL
    component and is kept.
    """
    found = similar_groups(docs, _buckets, id_col, text_col, shingle_words, percent)
    return found.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
