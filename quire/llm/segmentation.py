"""Sampled subword segmentations of texts, and decoding them.

A SentencePiece vocabulary allows many segmentations of a text; models train
better when they see several.  Each text gets its ``k`` segmentations with the
largest Gumbel-perturbed log-probabilities, which is sampling without
replacement.

Pieces never reach from one word into the next, so the lattice of a text is a
chain of small lattices, and those of repeated words are computed once.  The search is top-down: the best perturbed segmentation is an ordinary
sample; every other one leaves it at some word, and the maximum of the
perturbed values beyond each such word is a truncated Gumbel variable.  The
next segmentation comes from behind the largest of these bounds, which is what
an A* search over the lattice would open next.

Randomness comes from hashes of the row's key, so results don't depend on how
rows are spread over tasks.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.batches import map_batches
from quire.llm.hashing import mix

SPACE = "▁"  # how vocabularies write a space
SLOTS = 1_500_000    # characters of known words that a task keeps, some 50 bytes each
LEARN_SLOTS = 100_000  # characters of new words handled at once
LONGEST_UNIT = 512   # longer ones are cut
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_TINY = 1e-9


class Pieces(NamedTuple):
    """A vocabulary: text per piece (None for control pieces), the 256 byte pieces, and log-weights."""

    texts: list[str | None]
    byte_ids: list[int]
    weights: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        """Reads a SentencePiece model with byte fallback.

        A piece weighs as a word of its rank does under Zipf's law: merge-based
        vocabularies have ranks, but no probabilities.
        """
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i) for i in range(n)]
        texts = [None if special[i] else model.id_to_piece(i).replace(SPACE, " ") for i in range(n)]
        scores = np.array([model.get_score(i) for i in range(n)])
        rank = np.empty(n)
        rank[np.argsort(-scores, kind="stable")] = np.arange(n)
        return cls(texts, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], -np.log(rank + 10))


def decode(pieces: Pieces, ids: list[int]) -> str:
    """The text that a segmentation stands for."""
    raw = {i: bytes([b]) for b, i in enumerate(pieces.byte_ids)}
    data = b"".join(raw[i] if i in raw else (pieces.texts[i] or "").encode() for i in ids)
    return data.decode("utf-8", "replace")[1:]


def _times(n: int, factor: np.uint64) -> np.uint64:
    return np.uint64(n * int(factor) % 2**64)


def _uniform(seed: np.ndarray) -> np.ndarray:
    return ((mix(seed) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


class Vocabulary:
    """Finds pieces by the hash of their characters."""

    def __init__(self, pieces: Pieces):
        known = [(t, i) for i, t in enumerate(pieces.texts) if t]
        self.size, self.longest = len(pieces.texts), max(len(t) for t, _ in known)
        hashes = np.array([self.hash_of(t) for t, _ in known], dtype=np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array([i for _, i in known], dtype=np.int32)[order]
        self.filter = np.zeros(1 << 20, dtype=bool)
        self.filter[self.hashes >> np.uint64(44)] = True
        self.pairs = np.zeros(1 << 20, dtype=bool)
        codes = np.frombuffer("\0".join(t for t, _ in known).encode("utf-32-le"), np.uint32)
        inside = (codes[1:] != 0) & (codes[:-1] != 0)
        self.pairs[self._pair(codes)[inside]] = True
        self.weights = pieces.weights.astype(np.float32)
        self.lengths = np.array([len(t or "") for t in pieces.texts])
        self.byte_ids = np.array(pieces.byte_ids, dtype=np.int32)
        self.rare = float(pieces.weights.min())

    @staticmethod
    def _pair(codes: np.ndarray) -> np.ndarray:
        return (codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)) >> np.uint32(12)

    def cuts(self, codes: np.ndarray) -> np.ndarray:
        """Where no piece can hold a character together with the one before it."""
        return np.concatenate([[True], ~self.pairs[self._pair(codes)]])

    @staticmethod
    def hash_of(text: str) -> np.uint64:
        codes = mix(np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1))
        h = (codes * np.cumprod(np.full(len(codes), _BASE))).sum(dtype=np.uint64)
        return mix(np.array([h]))[0]

    def weight_of(self, ids: np.ndarray) -> np.ndarray:
        """Log-weights; an id beyond the vocabulary is a character, which weighs as its UTF-8 bytes."""
        out = self.weights[np.minimum(ids, self.size - 1)]
        if (bare := ids >= self.size).any():
            code = ids[bare] - self.size
            out[bare] = self.rare * (1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))
        return out

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece ids, -1 where there is none."""
        out = np.full(len(hashes), -1, dtype=np.int32)
        maybe = np.flatnonzero(self.filter[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        out[maybe] = np.where(self.hashes[at] == hashes[maybe], self.ids[at], -1)
        return out


class Lattices:
    """Word lattices, kept from one batch of texts to the next.

    A *unit* is a stretch of text that pieces never leave: it begins where no
    piece holds both neighbours, as between a word and a space.  A *slot* is a
    character of a known unit, with one more slot at each unit's end.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self._clear(SLOTS)

    def _clear(self, slots: int) -> None:
        """Forgets all units and makes room for ``slots``."""
        self.known, self.known_slot, self.used = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
        self.left = np.zeros(slots, dtype=np.int32)
        self.total = np.zeros(slots + self.v.longest)  # log of the summed weight of all ways to the unit's end
        # The pieces that can begin at each slot, all in a row: where a slot's begin, and each piece's id and length.
        self.first_piece, self.n_pieces = np.zeros(slots + 1, dtype=np.int64), 0
        self.pieces, self.length = np.zeros(2 * slots, dtype=np.int32), np.zeros(2 * slots, dtype=np.uint8)
        self.choice = np.zeros(2 * slots)  # slot + probability of choosing this piece or a shorter one

    def read(self, texts: list[str]) -> None:
        """Cuts texts into units: ``first_unit`` of each text, and each unit's slot."""
        lengths = np.array([len(t) + 1 for t in texts])
        codes = np.frombuffer("".join(" " + t for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        begins = self.v.cuts(codes)
        text_starts = np.cumsum(lengths) - lengths
        begins[text_starts] = True
        starts = np.flatnonzero(begins)
        sizes = np.diff(np.append(starts, len(codes)))
        if (long := sizes > LONGEST_UNIT).any():
            more = [np.arange(s, s + n, LONGEST_UNIT) for s, n in zip(starts[long], sizes[long])]
            starts = np.unique(np.concatenate([starts, *more]))
            sizes = np.diff(np.append(starts, len(codes)))
        self.first_unit = np.append(np.searchsorted(starts, text_starts), len(starts))
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * np.cumprod(np.full(len(codes), _BASE)), out=sums[1:])
        back = np.concatenate([[np.uint64(1)], np.cumprod(np.full(len(codes), _INVERSE))])
        span = lambda at, n: mix((sums[at + n] - sums[at]) * back[at])
        hashes, kept, unit = np.unique(span(starts, sizes), return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self.known, assume_unique=True)
        if self.used + (sizes[kept[new]] + 1).sum() > len(self.left):
            self._clear(max(SLOTS, int((sizes[kept] + 1).sum())))
            new[:] = True
        starts, sizes = starts[kept[new]], sizes[kept[new]]
        ends = np.cumsum(sizes + 1)
        order = np.argsort(np.concatenate([self.known, hashes[new]]), kind="stable")
        self.known = np.concatenate([self.known, hashes[new]])[order]
        self.known_slot = np.concatenate([self.known_slot, self.used + ends - (sizes + 1)])[order]
        for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(ends // LEARN_SLOTS)) + 1):
            self._learn(codes, starts[rows], sizes[rows], span)
        self.unit_slot = self.known_slot[np.searchsorted(self.known, hashes)][unit]

    def _learn(self, codes: np.ndarray, starts: np.ndarray, size: np.ndarray, span) -> None:
        """Adds units: piece ids and choice probabilities for every slot and piece length, by a sum over all endings."""
        if len(size) == 0:
            return
        v, base = self.v, self.used
        slot = np.cumsum(size + 1) - (size + 1)
        n = int((size + 1).sum())
        self.used += n
        left = np.repeat(slot + size, size + 1) - np.arange(n)
        at = np.repeat(starts - slot, size + 1) + np.arange(n)
        pieces, weight = np.full((n, v.longest), -1, dtype=np.int32), np.full((n, v.longest), -np.inf, dtype=np.float32)
        fits = np.flatnonzero(left)
        for length in range(1, v.longest + 1):
            fits = fits[left[fits] >= length]
            ids = v.find(span(at[fits], length))
            found = np.flatnonzero(ids >= 0)
            pieces[fits[found], length - 1] = ids[found]
            weight[fits[found], length - 1] = v.weights[ids[found]]
        bare = np.flatnonzero((pieces[:, 0] < 0) & (left > 0))  # characters that only bytes can spell
        code = codes[at[bare]].astype(np.int32)
        pieces[bare, 0] = v.size + code
        weight[bare, 0] = v.weight_of(pieces[bare, 0])
        total, choice = np.zeros(n + v.longest), np.full((n, v.longest), 2, dtype=np.float32)
        by_left = np.argsort(left, kind="stable")
        cuts = np.searchsorted(left[by_left], np.arange(left.max() + 2))
        for steps in range(1, len(cuts) - 1):
            rows = by_left[cuts[steps]:cuts[steps + 1]]
            wide = min(steps, v.longest)
            ways = weight[rows, :wide] + total[rows[:, None] + np.arange(1, wide + 1)]
            top = ways.max(axis=1, keepdims=True)
            share = np.cumsum(np.exp(ways - top), axis=1)
            total[rows] = top[:, 0] + np.log(share[:, -1])
            choice[rows, :wide] = share / share[:, -1:]
        self.left[base:base + n], self.total[base:base + n] = left, total[:n]
        row, column = np.nonzero(pieces >= 0)
        end = self.n_pieces + len(row)
        if end > len(self.pieces):
            self.pieces, self.length, self.choice = (np.concatenate([x[:self.n_pieces], np.zeros(end, x.dtype)])
                                                     for x in (self.pieces, self.length, self.choice))
        here = slice(self.n_pieces, end)
        self.pieces[here], self.length[here], self.choice[here] = pieces[row, column], column + 1, base + row + choice[row, column].astype(np.float64)
        self.first_piece[base:base + n + 1] = self.n_pieces + np.searchsorted(row, np.arange(n + 1))
        self.n_pieces = end

    def draw(self, units: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One sampled segmentation per unit: all pieces in a row, their number and log-probability per unit."""
        place = self.unit_slot[units]
        log_p = -self.total[place]
        live, steps, count = np.arange(len(units)), [], np.zeros(len(units), dtype=np.int64)
        while len(live):
            at = place[live]
            u = _uniform(seeds[live] + _times(len(steps) + 1, _BASE)).astype(np.float32)
            chosen, bound = self.first_piece[at], at + u.astype(np.float64)
            longer = np.arange(len(at))
            while len(longer := longer[self.choice[chosen[longer]] < bound[longer]]):
                chosen[longer] += 1
            ids = self.pieces[chosen]
            log_p[live] += self.v.weight_of(ids)
            count[live] += 1
            steps.append((live, ids))
            place[live] = at + self.length[chosen]
            live = live[self.left[place[live]] > 0]
        start = np.cumsum(count) - count
        out = np.empty(int(count.sum()), dtype=np.int32)
        for k, (rows, ids) in enumerate(steps):
            out[start[rows] + k] = ids
        return out, count, np.minimum(log_p, 0)

    def draw_other(self, unit: int, excluded: list[tuple[int, ...]], seed: int) -> tuple[list[int], float]:
        """A segmentation of one unit that is none of ``excluded``, and its log-probability."""
        at, out, log_p = int(self.unit_slot[unit]), [], -float(self.total[self.unit_slot[unit]])
        draws = _uniform(np.uint64(seed) + np.arange(1, self.left[at] + 2, dtype=np.uint64) * _BASE)
        while self.left[at]:
            wide = min(int(self.left[at]), self.v.longest)
            here = slice(self.first_piece[at], self.first_piece[at + 1])
            pieces, weight = np.full(wide, -1), np.full(wide, -np.inf)
            pieces[self.length[here] - 1], weight[self.length[here] - 1] = self.pieces[here], self.v.weight_of(self.pieces[here])
            mass = np.exp(weight + self.total[at + 1:at + 1 + wide] - self.total[at])
            on_way = [e for e in excluded if list(e[:len(out)]) == out]
            for e in on_way:  # what the excluded ones weigh is not to be drawn
                step = e[len(out):]
                value, first = self.v.weight_of(np.array(step)).sum(dtype=np.float64) - self.total[at], self._length(step[0]) - 1
                mass[first] = max(0.0, mass[first] - np.exp(value))
            mass[mass < _TINY * _TINY] = 0
            total = np.cumsum(mass)
            pick = min(int(np.searchsorted(total, draws[len(out)] * total[-1], side="right")), int(np.flatnonzero(mass)[-1])) \
                if total[-1] > 0 else int(np.argmax(weight))
            out.append(int(pieces[pick]))
            log_p += float(weight[pick])
            at += pick + 1
        return out, min(log_p, 0.0)

    def _length(self, piece: int) -> int:
        return 1 if piece >= self.v.size else int(self.v.lengths[piece])


class Sample(NamedTuple):
    pieces: np.ndarray
    count: np.ndarray   # pieces per unit
    log_p: np.ndarray   # per unit
    perturbed: float


def _below(location: np.ndarray, bound: float, u: np.ndarray) -> np.ndarray:
    """Gumbel variables at ``location`` given that they stay below ``bound``."""
    with np.errstate(over="ignore", divide="ignore"):
        return location - np.log(-np.log(u) + np.exp(np.minimum(location - bound, 700)))


def sample_segmentations(lat: Lattices, texts: list[str], seeds: np.ndarray, k: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """Per text up to ``k`` distinct segmentations as (pieces, log-probability, inclusion probability), best first."""
    lat.read(texts)
    first = lat.first_unit
    n = np.diff(first)
    number = np.arange(first[-1]) - np.repeat(first[:-1], n)
    unit_seed = lambda turn, units, owner: mix(seeds[owner] + _times(turn, _INVERSE)) + number[units].astype(np.uint64) * _INVERSE
    samples: list[list[Sample]] = [[] for _ in texts]
    heaps: list[list[tuple]] = [[] for _ in texts]
    bound = [float(g) for g in -np.log(-np.log(_uniform(seeds)))]
    # What each text draws next: (kept head of an earlier sample, other pieces for one unit, first free unit, excluded there).
    plans: list[tuple | None] = [(None, None, 0, [])] * len(texts)
    for turn in range(k):
        busy = [t for t, plan in enumerate(plans) if plan]
        free = [np.arange(first[t] + plans[t][2], first[t + 1]) for t in busy]
        units = np.concatenate(free) if free else np.zeros(0, int)
        ids, count, log_p = lat.draw(units, unit_seed(turn, units, np.repeat(busy, [len(f) for f in free]))) if len(units) else (
            np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0))
        unit_at = np.cumsum([0] + [len(f) for f in free])
        piece_at = np.concatenate([[0], np.cumsum(count)])
        for t, a, b in zip(busy, unit_at, unit_at[1:]):
            head, other, begin, excluded = plans[t]
            new = [(ids[piece_at[a]:piece_at[b]], count[a:b], log_p[a:b])]
            if head is not None:
                kept = begin - 1
                new = [(head.pieces[:head.count[:kept].sum()], head.count[:kept], head.log_p[:kept]),
                       (np.array(other[0], np.int32), np.array([len(other[0])]), np.array([other[1]])), *new]
            s = Sample(*(np.concatenate(parts) for parts in zip(*new)), bound[t])
            samples[t].append(s)
            # Every other segmentation behind this plan leaves the sample at some unit.
            begin = max(0, begin - 1)
            before = np.cumsum(s.log_p) - s.log_p
            rest = -np.expm1(s.log_p[begin:])
            if excluded:
                rest[0] -= sum(np.exp(p) for _, p in excluded)
            with np.errstate(divide="ignore"):
                location = before[begin:] + np.where(rest > _TINY, np.log(np.maximum(rest, _TINY)), -np.inf)
            u = _uniform(seeds[t] + np.uint64(7919 * (turn + 1)) + np.arange(len(location), dtype=np.uint64) * _BASE)
            values = _below(location, s.perturbed, u)
            ends = np.cumsum(s.count)
            for i in np.argsort(-values)[:k - turn]:
                if values[i] > -np.inf:
                    own = (tuple(s.pieces[ends[begin + i] - s.count[begin + i]:ends[begin + i]].tolist()), float(s.log_p[begin + i]))
                    heapq.heappush(heaps[t], (-float(values[i]), len(samples[t]), begin + int(i), [*(excluded if i == 0 else []), own]))
        for t in busy:
            plans[t] = None
            if heaps[t] and turn + 1 < k:
                value, source, i, excluded = heapq.heappop(heaps[t])
                bound[t] = -value
                other = lat.draw_other(first[t] + i, [e for e, _ in excluded], int(mix(seeds[t:t + 1] + np.uint64(turn + 101))[0]))
                plans[t] = (samples[t][source - 1], other, i + 1, excluded)
    out = []
    for t, own in enumerate(samples):
        limit = -heaps[t][0][0] if heaps[t] else -np.inf
        log_p = [float(s.log_p.sum()) for s in own]
        out.append([(_spell(lat.v, s.pieces), p, float(-np.expm1(-np.exp(min(p - limit, 700.0)))) if heaps[t] else 1.0)
                    for s, p in zip(own, log_p)])
    return out


def _spell(v: Vocabulary, ids: np.ndarray) -> np.ndarray:
    """Replaces characters without a piece by the pieces of their UTF-8 bytes."""
    bare = np.flatnonzero(ids >= v.size)
    if len(bare) == 0:
        return ids
    spelled = {c: v.byte_ids[np.frombuffer(chr(c - v.size).encode("utf-8", "surrogatepass"), np.uint8)] for c in np.unique(ids[bare]).tolist()}
    if all(len(s) == 1 for s in spelled.values()):
        ids = ids.copy()
        ids[bare] = [spelled[c][0] for c in ids[bare].tolist()]
        return ids
    parts, at = [], 0
    for i in bare.tolist():
        parts += [ids[at:i], spelled[int(ids[i])]]
        at = i + 1
    return np.concatenate([*parts, ids[at:]])


def sampled_segmentations(docs: DataFrame, model_file: str, k: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, sample, n_pieces, log_prob, inclusion, pieces): up to ``k`` segmentations of every whole text.

    ``sample`` counts from 1 in order of the perturbed log-probability;
    ``inclusion`` is the probability that a sampling with the same threshold
    includes the segmentation.  Decoding ``pieces`` gives the text back.  NULL
    and empty texts have one segmentation without pieces; texts with fewer
    than ``k`` segmentations have fewer rows.  Rows with equal keys and texts
    get equal samples.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces.load(model_file))

    def make():
        lattices = Lattices(Vocabulary(pieces.value))

        def segment(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch.column(2).to_pylist()
            some = [i for i, t in enumerate(texts) if t]
            seeds = batch.column(1).to_numpy().view(np.uint64)[some]
            rows = [(i, 1, np.zeros(0, np.int32), 0.0, 1.0) for i, t in enumerate(texts) if not t]
            for i, found in zip(some, sample_segmentations(lattices, [texts[i] for i in some], seeds, k) if some else []):
                rows += [(i, rank, *f) for rank, f in enumerate(found, 1)]
            at, rank, ids, log_p, inclusion = zip(*rows)
            sizes = [len(x) for x in ids]
            return pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(at)), pa.array(rank, pa.int32()), pa.array(sizes, pa.int64()), pa.array(log_p, pa.float64()),
                pa.array(inclusion, pa.float64()), pa.ListArray.from_arrays(np.cumsum([0, *sizes], dtype=np.int32), np.concatenate(ids)),
            ], names=["id", "sample", "n_pieces", "log_prob", "inclusion", "pieces"])
        return segment

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col)).alias("seed"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, make, f"id {kind}, sample int, n_pieces long, log_prob double, inclusion double, pieces array<int>",
                       group_chars=1_000_000).withColumnRenamed("id", id_col)


def decoded_texts(segmentations: DataFrame, model_file: str) -> DataFrame:
    """``segmentations`` with a column ``text`` that its ``pieces`` spell; no pieces spell an empty text."""
    pieces = segmentations.sparkSession.sparkContext.broadcast(Pieces.load(model_file))

    def make():
        return lambda batch: batch.append_column("text", pa.array(
            [decode(pieces.value, ids or []) for ids in batch.column("pieces").to_pylist()], pa.string()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in segmentations.schema)
    return map_batches(segmentations, make, f"{schema}, text string")
