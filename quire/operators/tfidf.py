"""TF-IDF features of review text, as relational operators.

The plan has one wide shuffle over text data, the vocabulary fit:

1. Per review, a narrow projection sorts the tokens and turns runs of equal
   tokens into ``(term, tf)`` pairs, so counting terms inside a review needs no
   shuffle.
2. ``groupBy(term)`` sums term counts and document counts; partial aggregation
   on the map side collapses frequent terms before the exchange.  The top
   ``vocab_size`` terms (count descending, then term in code-point order) form
   the vocabulary, a table of at most ``vocab_size`` rows.
3. The vocabulary is broadcast (its size is bounded by ``vocab_size``) into a
   hash join with the ``(review, term, tf)`` rows, giving the weights with no
   shuffle of the big side.
4. For the scored reviews, every task holds the vocabulary and weighs the
   terms of its own reviews, so their texts are not shuffled.

``N`` is a scalar subquery over the cleaned reviews, so reviews without any
vocabulary term still count and still come out, with empty arrays.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.text import tokenize
from quire.operators.learning import weigh_known_terms
from quire.session import shared_dir
from quire.sources.reviews import spread

DEFAULT_VOCAB_SIZE = 1000
# Above this many terms the vocabulary is not broadcast but joined by shuffle.
BROADCAST_VOCAB_LIMIT = 200_000

_FEATURE = T.StructType([
    T.StructField("term_index", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])
def doc_terms(reviews: DataFrame, key: str = "uid", text_col: str = "reviewText",
              carry: tuple[str, ...] = (), first_only: tuple[str, ...] = ()) -> DataFrame:
    """One row per review and distinct token: ``(key, *carry, term, tf)``.  Narrow.

    Sorting the tokens of a review puts equal ones next to each other; each run
    of equal tokens is one term and its length the term frequency.  Each step
    is its own projection so that the lambdas read a computed column instead of
    re-evaluating the sort for every element.  ``carry`` names small review
    columns (id, product, rating) kept beside each term, so later per-review
    figures need no join back to the reviews.

    With ``first_only`` the named columns are kept on the review's first row
    only (NULL on the others, flagged by ``first``), and a review without
    tokens keeps one row with a NULL term, so that the review's own columns
    travel once with its terms.
    """
    names = [key, *carry, *[c for c in first_only if c not in carry]]
    sorted_tokens = reviews.select(*names, F.sort_array(tokenize(F.col(text_col))).alias("_tokens"))
    tokens = F.col("_tokens")
    n = F.size(tokens)
    with_starts = sorted_tokens.select(
        *names, "_tokens",
        F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                 lambda i: (i <= n) & ((i == 1) | (F.try_element_at(tokens, i) != F.try_element_at(tokens, i - 1))))
        .alias("_starts"))
    starts = F.col("_starts")
    runs = F.transform(starts, lambda p, j: F.struct(
        F.try_element_at(tokens, p).alias("term"),
        (F.coalesce(F.try_element_at(starts, j + 2), n + 1) - p).cast("bigint").alias("tf"),
        (j == 0).alias("first")))
    if not first_only:
        return with_starts.select(key, *carry, F.inline(runs)).drop("first")
    rows = with_starts.select(*names, F.inline_outer(runs))
    first = F.coalesce(F.col("first"), F.lit(True))
    return rows.select(key, *carry, "term", "tf", first.alias("first"),
                       *[F.when(first, F.col(c)).alias(c) for c in first_only if c not in carry])


def document_count(reviews: DataFrame) -> Column:
    """The number of rows of ``reviews`` as a scalar subquery column."""
    return reviews.select(F.count(F.lit(1))).scalar()


def fit_vocabulary(terms: DataFrame, n_docs: Column, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """The ``vocab_size`` most frequent terms with counts, document frequency and idf.

    Ties in the count are broken by the term in code-point order, so the
    vocabulary does not depend on partitioning.  idf = ln((N+1)/(df+1)).
    """
    if vocab_size < 1:
        raise ValueError("vocab_size must be at least 1")
    stats = terms.groupBy("term").agg(F.sum("tf").alias("term_count"),
                                      F.count(F.lit(1)).alias("doc_freq"))
    order = [F.desc("term_count"), F.asc("term")]
    top = stats.orderBy(*order).limit(vocab_size)
    # At most vocab_size rows reach this window.
    ranked = top.withColumn("term_index", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
    return ranked.select(
        "term_index", "term", "term_count", "doc_freq",
        F.log((n_docs + F.lit(1)).cast("double") / (F.col("doc_freq") + 1)).alias("idf"),
    )


def _small(vocabulary: DataFrame, vocab_size: int) -> DataFrame:
    return F.broadcast(vocabulary) if vocab_size <= BROADCAST_VOCAB_LIMIT else vocabulary


def weigh_terms(terms: DataFrame, vocabulary: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """The term rows restricted to the vocabulary, with ``term_index`` and ``weight``.

    weight = tf * idf, kept when it is 0.  Other columns of ``terms`` pass through.
    """
    model = _small(vocabulary.select("term", "term_index", "idf"), vocab_size)
    keep = [c for c in terms.columns if c not in ("term", "tf")]
    return terms.join(model, "term").select(
        *keep, "term_index", "term", "tf", (F.col("tf") * F.col("idf")).alias("weight"))


def _has_shuffle(df: DataFrame) -> bool:
    """Whether computing ``df`` involves an exchange, which may order rows differently each time.

    When the plan cannot be inspected the answer is yes, the safe side.
    """
    try:
        return "Exchange" in df._jdf.queryExecution().executedPlan().toString()
    except AttributeError:
        return True


def with_row_ids(reviews: DataFrame, name: str = "uid") -> DataFrame:
    """``reviews`` with a unique row id that every branch of a plan sees alike.

    Over a file scan and narrow steps the ids are recomputed identically; if
    ``reviews`` involves a shuffle the rows with their ids are checkpointed in
    the shared checkpoint folder first.  The rows are then spread over the
    cluster.
    """
    keyed = reviews.withColumn(name, F.monotonically_increasing_id())
    if _has_shuffle(reviews):
        shared_dir(reviews.sparkSession)
        keyed = keyed.checkpoint(eager=True)
    return spread(keyed)


def score_reviews(keyed: DataFrame, vocabulary: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE,
                  key: str = "uid", keep_key: bool = False) -> DataFrame:
    """Scored reviews in one pass over the review rows, which stay where they are.

    The vocabulary, at most ``vocab_size`` rows, goes to every task, which
    weighs its reviews' terms row by row; no text is shuffled.  Only a
    vocabulary too large for that is joined.
    """
    if vocab_size > BROADCAST_VOCAB_LIMIT:
        return _score_by_join(keyed, vocabulary, key, keep_key)
    model = vocabulary.orderBy("term_index").select("term", "idf").collect()
    names = [*([key] if keep_key else []), "id", "reviewText"]
    if not model:
        f = F.array().cast(T.ArrayType(_FEATURE))
        return keyed.select(*names, *_feature_columns(f["term_index"], f["term"], f["weight"]), "overall")
    terms = [r["term"] for r in model]
    weighed = weigh_known_terms(keyed, terms, [float(r["idf"]) for r in model], features_col="_weights")
    all_terms = keyed.sparkSession.createDataFrame([(terms,)], "_terms array<string>")
    stored = weighed.withColumn("_weights", F.unwrap_udt("_weights")).crossJoin(F.broadcast(all_terms))
    index = F.col("_weights.indices")
    words = F.transform(index, lambda i: F.get("_terms", i))
    return stored.select(*names, *_feature_columns(index, words, F.col("_weights.values")), "overall")


def _feature_columns(index: Column, words: Column, weights: Column) -> list[Column]:
    return [F.size(index).cast("int").alias("feature_indices_size"), index.alias("feature_indices"),
            words.alias("feature_indices_words"), weights.cast("array<float>").alias("feature_values")]


def _score_by_join(keyed: DataFrame, vocabulary: DataFrame, key: str, keep_key: bool) -> DataFrame:
    """Scored reviews over a vocabulary of any size.

    Each review's id, rating and text ride on its first term row; after the
    join with the vocabulary only vocabulary terms and first rows remain, and
    one aggregation by row id gathers the arrays.
    """
    rows = doc_terms(keyed, key=key, first_only=("id", "overall", "reviewText"))
    joined = rows.join(vocabulary.select("term", "term_index", "idf"), "term", "left").where(
        F.col("term_index").isNotNull() | F.col("first"))
    feature = F.when(F.col("term_index").isNotNull(), F.struct(
        "term_index", "term", (F.col("tf") * F.col("idf")).alias("weight")))
    per_review = joined.groupBy(key).agg(
        F.first("id", ignorenulls=True).alias("id"),
        F.first("reviewText", ignorenulls=True).alias("reviewText"),
        F.first("overall", ignorenulls=True).alias("overall"),
        F.array_sort(F.collect_list(feature)).alias("features"))
    f = F.col("features")
    return per_review.select(*([key] if keep_key else []), "id", "reviewText",
                             *_feature_columns(f["term_index"], f["term"], f["weight"]), "overall")


def feature_counts(keyed: DataFrame, vocabulary: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE,
                   key: str = "uid", columns: tuple[str, ...] = ("id", "overall", "reviewText")) -> DataFrame:
    """``(key, *columns, feature_indices_size)`` of every review, without the feature arrays."""
    rows = doc_terms(keyed, key=key, first_only=columns)
    model = _small(vocabulary.select("term", "term_index"), vocab_size)
    joined = rows.join(model, "term", "left").where(F.col("term_index").isNotNull() | F.col("first"))
    return joined.groupBy(key).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in columns],
        F.count("term_index").cast("int").alias("feature_indices_size"))


def token_counts(keyed: DataFrame, vocabulary: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE,
                 key: str = "uid") -> DataFrame:
    """``(key, tokens, features)`` of every review: tokens (NULL if there are none) and distinct vocabulary terms."""
    model = _small(vocabulary.select("term", "term_index"), vocab_size)
    return doc_terms(keyed, key=key, first_only=("id",)).join(model, "term", "left").groupBy(key).agg(
        F.sum("tf").alias("tokens"), F.count("term_index").alias("features"))


@dataclass
class TfidfRun:
    """The frames of one TF-IDF fit over cleaned reviews.

    ``reviews`` are cleaned reviews (``id, asin, overall, reviewText``);
    ``known_count`` is their number when the caller already has it (saving a
    pass over the reviews).  A row id is added here so that repeated review ids stay separate rows.  The row
    id is read in two branches of the plan (terms, and the join back to the
    text), so it is assigned directly over ``reviews``, which must be
    deterministic (a file scan and narrow steps on it); only then are the rows
    spread over the cluster.
    """

    reviews: DataFrame
    vocab_size: int = DEFAULT_VOCAB_SIZE
    known_count: int | None = None

    @cached_property
    def keyed(self) -> DataFrame:
        return with_row_ids(self.reviews)

    @cached_property
    def n_docs(self) -> Column:
        """N: a known count if the caller has one, else a scalar subquery."""
        if self.known_count is not None:
            return F.lit(self.known_count).cast("bigint")
        return document_count(self.reviews)

    @cached_property
    def terms(self) -> DataFrame:
        carry = tuple(c for c in ("id", "asin", "overall") if c in self.reviews.columns)
        return doc_terms(self.keyed, carry=carry)

    @cached_property
    def vocabulary(self) -> DataFrame:
        return fit_vocabulary(self.terms, self.n_docs, self.vocab_size)

    @cached_property
    def weights(self) -> DataFrame:
        return weigh_terms(self.terms, self.vocabulary, self.vocab_size)

    @cached_property
    def scored(self) -> DataFrame:
        return score_reviews(self.keyed, self.vocabulary, self.vocab_size)

    def score(self, rows: DataFrame, keep_key: bool = False) -> DataFrame:
        """Scores some of ``keyed``'s rows (for example one page) with this run's vocabulary."""
        return score_reviews(rows, self.vocabulary, self.vocab_size, keep_key=keep_key)

    @cached_property
    def scored_keyed(self) -> DataFrame:
        """The scored reviews with their row id ``uid``."""
        return score_reviews(self.keyed, self.vocabulary, self.vocab_size, keep_key=True)



def score_with_model(reviews: DataFrame, model: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Scores cleaned reviews with a stored vocabulary and idf; nothing is refitted."""
    return score_reviews(with_row_ids(reviews), model, vocab_size)
