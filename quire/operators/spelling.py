"""Better spellings for searched words, from the words that the reviews use.

Two words within ``d`` edits of each other share a part: cut one of them into
``d + 1`` pieces, and at least one piece is untouched by the edits and stands in
the other word, moved by ``d`` places at most.  Candidates are therefore found
by an equi-join on such pieces, and only they are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pieces(word: Column, size: Column, max_distance: int) -> Column:
    """The pieces of a known word for every number of edits that its length allows."""
    def piece(edits: int, i: int) -> Column:
        start, end = F.floor(size * i / (edits + 1)), F.floor(size * (i + 1) / (edits + 1))
        return F.struct(F.lit(edits).alias("edits"), size.alias("size"), F.lit(i).alias("part"),
                        F.substring(word, start + 1, end - start).alias("piece"))
    return F.array(*[piece(d, i) for d in range(max_distance + 1) for i in range(d + 1)])


def _probes(max_distance: int) -> Column:
    """Where to look for an untouched piece: known words may be longer or shorter, and the piece may have moved."""
    return F.array(*[F.struct(F.lit(d).alias("edits"), F.lit(longer).alias("longer"), F.lit(i).alias("part"), F.lit(moved).alias("moved"))
                     for d in range(max_distance + 1) for i in range(d + 1)
                     for longer in range(-d, d + 1) for moved in range(-d, d + 1)])


def suggest_spellings(searched: DataFrame, known: DataFrame, max_distance: int = 2, times: int = 10, k: int = 5) -> DataFrame:
    """Up to ``k`` suggestions for each searched word: word, rank, suggestion, distance, occurrences.

    ``searched`` has distinct words in ``word``; ``known`` distinct words with
    their ``occurrences``.  A suggestion is another known word that differs, in
    lower case, by at most ``max_distance`` inserted, deleted or replaced code
    points and by fewer than half of the searched word's, and that occurs
    ``times`` times as often or more.  The closest come first, then the most
    frequent, then by code points.  NULL words have no suggestions.
    """
    low = known.select(F.col("word").alias("suggestion"), "occurrences", F.lower("word").alias("known_low"))
    pieces = low.select("*", F.inline(_pieces(F.col("known_low"), F.char_length("known_low"), max_distance)))
    asked = searched.join(known, "word", "left").select(
        "word", F.coalesce("occurrences", F.lit(0)).alias("own"), F.lower("word").alias("low"),
        F.least(F.lit(max_distance), F.floor((F.char_length("word") - 1) / 2).cast("int")).alias("allowed"))
    size = F.char_length("low") + F.col("longer")
    start = F.floor(size * F.col("part") / (F.col("edits") + 1))
    length = F.floor(size * (F.col("part") + 1) / (F.col("edits") + 1)) - start
    at = start + F.col("moved")
    probes = (asked.select("*", F.inline(_probes(max_distance))).where("edits = allowed")
              .where((at >= 0) & (at + length <= F.char_length("low")))
              .select("word", "own", "low", "edits", size.alias("size"), "part", F.substring("low", at + 1, length).alias("piece")).distinct())
    near = (probes.join(pieces, ["edits", "size", "part", "piece"])
            .where((F.col("word") != F.col("suggestion")) & (F.col("occurrences") >= times * F.col("own")))
            .withColumn("distance", F.levenshtein("low", "known_low"))
            .where(F.col("distance") <= F.col("edits"))
            .select("word", "suggestion", "distance", "occurrences").distinct())
    best = Window.partitionBy("word").orderBy("distance", F.desc("occurrences"), "suggestion")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "word", "rank", "suggestion", "distance", "occurrences")
