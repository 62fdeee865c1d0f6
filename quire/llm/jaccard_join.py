"""Jaccard self-join of texts on word n-grams, by partitioning the universe of n-grams.

Similar sets differ in few n-grams.  If a hash deals all n-grams to segments,
two such sets hold exactly the same part in every segment but those few, so
they can be found by the parts they hold.  A set of n n-grams differs from a
partner by at most d = n (1 - s) / s n-grams at similarity s:

* Sets fall into bands by size, each with its own number of segments.  A set
  near the top of its band also takes part in the next, where partners may be.
* Of its parts, a set uses d + 1.  All sets prefer parts in the same order, and
  two that differ in d parts at most then use one in common, just as in a
  prefix filter.  The order is by cost: parts with many n-grams come first, as
  few other sets hold them, and empty ones are never used.
* Short texts have too few n-grams for selective parts.  They have d = 1, and
  are found by the whole set and by the set less any one n-gram.

Candidates are verified on their full sets.  No pair of similar sets is lost,
except if the n-grams of a short set fall into d segments or fewer.  The chance
of that is below 1e-8 at 85 % similarity, and grows at lower ones.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from quire.llm.hashing import mix
from quire.llm.set_links import similar_groups


def _allowed(sizes: np.ndarray, percent: int) -> np.ndarray:
    """In how many n-grams a set of each size differs from a similar one at most."""
    return 100 * sizes // percent - sizes


def _ranks(group: np.ndarray) -> np.ndarray:
    """Position of each row within its group; rows of a group stand together."""
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    return np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))


def _part_keys(grams: np.ndarray, owner: np.ndarray, sizes: np.ndarray, band: np.ndarray, top: np.ndarray,
               percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(owner, key) of the parts that each set uses in its ``band``, whose sizes end below ``top``."""
    segments = top // 4 + 8
    h = mix(grams ^ mix(band.astype(np.uint64) + np.uint64(1))[owner])
    segment = ((h >> np.uint64(32)) * segments[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    first = np.cumsum(segments) - segments
    place = first[owner] + segment
    count = np.bincount(place, minlength=int(segments.sum()))
    content = np.zeros(len(count), dtype=np.uint64)
    np.add.at(content, place, mix(h))
    held = np.flatnonzero(count)
    of = np.repeat(np.arange(len(sizes)), segments)[held]
    key = mix(content[held] + mix((held - first[of]).astype(np.uint64) + (band[of].astype(np.uint64) << np.uint64(40))))
    order = np.lexsort([key, -count[held], of])
    of, key = of[order], key[order]
    used = _ranks(of) <= _allowed(sizes, percent)[of] if len(of) else np.zeros(0, bool)
    return of[used], key[used]


def partition_keys(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all sets in a row and where each set's begin; sets at least ``percent`` % similar, but not equal, share one."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    allowed = _allowed(sizes, percent)
    short = allowed == 1
    whole = np.zeros(len(sets), dtype=np.uint64)
    np.add.at(whole, owner, mix(grams))
    some = short[owner]
    found = [(np.flatnonzero(short), mix(whole[short])), (owner[some], mix(whole[owner[some]] - mix(grams[some])))]
    lowest = int(np.flatnonzero(_allowed(np.arange(1, 202), percent) >= 2)[0]) + 1  # no set below has d = 2
    band = np.where(sizes < lowest, -1, np.log2(np.maximum(sizes, lowest) / lowest).astype(np.int64))
    reaches = (allowed > 0) & (100 * sizes >= percent * (lowest << (band + 1)))
    for chosen, bands in ((band >= 0, band), (reaches, band + 1)):
        rows = np.flatnonzero(chosen)
        if len(rows):
            number = np.full(len(sets), -1)
            number[rows] = np.arange(len(rows))
            mine = chosen[owner]
            of, key = _part_keys(grams[mine], number[owner[mine]], sizes[rows], bands[rows], lowest << (bands[rows] + 1), percent)
            found.append((rows[of], key))
    of, keys = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(of, kind="stable")
    return keys[order], np.searchsorted(of[order], np.arange(len(sets) + 1))


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", gram_words: int = 4, percent: int = 85) -> DataFrame:
    """(id, n_shingles, component_id): the groups that links between similar texts form.

    Two texts are linked if their sets of distinct ``gram_words``-word runs
    have a Jaccard similarity of at least ``percent`` % (80 to 99).  Words are
    lower-cased (A-Z) runs without ASCII white space, and a text of fewer words
    is one run.  ``component_id`` is the smallest id that links reach, the
    text's own included.  NULL, empty and blank texts have no runs and are
    linked with nothing.  Ids are distinct integers; a row without an id has a
    NULL component.
    """
    return similar_groups(docs, lambda sets: partition_keys(sets, percent), id_col, text_col, gram_words, percent)
