"""Toxicity scores from a factorization machine over hashed terms.

A document is described by the terms that occur in it: its words and their
first letters, hashed. A factorization machine weighs single terms and, through
a few factors per term, every pair of them, so that an insult may count for
more next to the name of a group. Only terms whose documents are labelled toxic
clearly more or less often than others take part, and terms that make this
difference only next to another term. This keeps the machine small and lets few
examples suffice.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pmforge.llm.storage import stored
from pmforge.llm.words import ascii_words

# Labelled documents the machine learns from, chosen by hash.
MAX_TRAINING_DOCUMENTS = 20_000
# Standard errors by which the rates of a term that takes part differ at least.
MIN_DEVIATION = 5.0
# The same for two terms together, of which far more are compared, and the share of the examples
# that each of them stands in. Rarer terms hardly ever meet by chance.
MIN_PAIR_DEVIATION = 7.0
MIN_PAIR_SHARE = 0.02
PREFIX_LETTERS = 4
TERM_BITS = 30
# Words remembered with their terms in each Python worker.
MAX_CACHED_WORDS = 500_000
TOXIC_SCORE = 0.7
FACTORS = 4
STEPS = 300
LEARNING_RATE = 0.2
PENALTY = 1e-6


def word_terms(word: bytes) -> tuple[int, int]:
    """Hashed terms of a word: itself, and its first letters."""
    prefix = word.decode(errors="replace")[:PREFIX_LETTERS].encode()
    mask = (1 << TERM_BITS) - 1
    return zlib.crc32(b"=" + word) & mask, zlib.crc32(b"^" + prefix) & mask


def _term_finder(keep: dict[int, int] | None = None) -> Callable[[bytes | None], np.ndarray]:
    """A function giving the distinct terms of a text, or the numbers of those in ``keep``."""
    cache: dict[bytes, tuple[int, ...]] = {}

    def find(text: bytes | None) -> np.ndarray:
        found: set[int] = set()
        for word in set(ascii_words(text)):
            terms = cache.get(word)
            if terms is None:
                terms = word_terms(word)
                if keep is not None:
                    terms = tuple(keep[t] for t in terms if t in keep)
                if len(cache) >= MAX_CACHED_WORDS:
                    cache.clear()
                cache[word] = terms
            if terms:
                found.update(terms)
        return np.fromiter(found, np.int32, len(found))

    return find


def _signature(terms: np.ndarray) -> np.ndarray:
    """Three min-hashes, which texts with nearly the same terms share as a rule and others hardly ever."""
    if not len(terms):
        return terms
    mixed = terms.astype(np.uint64)[:, None] * np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint64)
    return (mixed % np.uint64((1 << 31) - 1)).min(0).astype(np.int32)


class FactorizationMachine:
    """Probability of the toxic label, given the numbers of the terms present."""

    def __init__(self, terms: list[int], intercept: float, weights: np.ndarray, factors: np.ndarray):
        self.numbers = {term: i for i, term in enumerate(terms)}
        self.intercept, self.weights, self.factors = intercept, weights, factors
        self.squares = (factors**2).sum(1)

    def score(self, present: np.ndarray) -> float:
        pairs = (self.factors[present].sum(0) ** 2).sum() - self.squares[present].sum()
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.weights[present].sum() + pairs / 2, -500, 500))))


def _fit(present: list[np.ndarray], label: np.ndarray, width: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Intercept, weights and factors that minimise the log loss, by gradient descent (Adam).

    ``present`` holds the numbers of each example's terms, below ``width``; each
    stands in some example. Only terms that are present take memory and time.
    """
    n, rate = len(label), label.mean()
    # The intercept is a last term, without factors, that every example has.
    last = np.array([width], np.int32)
    terms = np.concatenate([part for found in present for part in (found, last)])
    sizes = np.array([len(found) + 1 for found in present])
    examples = np.repeat(np.arange(n, dtype=np.int32), sizes)[np.argsort(terms, kind="stable")]
    by_example = np.cumsum(sizes) - sizes
    seen = np.bincount(terms, minlength=width + 1)
    by_term = np.cumsum(seen) - seen
    # First row: weights; the others: factors.
    params = np.zeros((1 + FACTORS, width + 1), np.float32)
    params[1:, :-1] = np.random.default_rng(0).normal(0, 0.01, (width, FACTORS)).T
    params[0, -1] = np.log(rate / (1 - rate))
    mean, square, gradient = np.zeros_like(params), np.zeros_like(params), np.zeros_like(params)
    for step in range(1, STEPS + 1):
        single, *sums = (np.add.reduceat(row[terms], by_example) for row in params)
        squares = np.add.reduceat((params[1:] ** 2).sum(0)[terms], by_example)
        pairs = (sum(total**2 for total in sums) - squares) / 2
        error = ((1 / (1 + np.exp(-np.clip(single + pairs, -80, 80))) - label) / n).astype(np.float32)
        gradient[0] = np.add.reduceat(error[examples], by_term)
        for k, total in enumerate(sums, 1):
            gradient[k] = np.add.reduceat((error * total)[examples], by_term) - gradient[0] * params[k]
        gradient[1:, -1] = 0
        gradient[:, :-1] += PENALTY * params[:, :-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        params -= LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return float(params[0, -1]), params[0, :-1], params[1:, :-1].T


def terms_telling_in_pairs(present: list[np.ndarray], label: np.ndarray, width: int) -> np.ndarray:
    """Numbers of the terms below ``width`` that tell toxic examples apart together with another one.

    Two terms do if the toxic share among the examples with both is clearly out of line with the shares
    for either, for all, and with the two differences added up. There are as many clean examples as toxic ones.
    """
    rng = np.random.default_rng(0)
    few = min(int(label.sum()), int(len(label) - label.sum()))
    rows = np.concatenate([rng.permutation(np.flatnonzero(label == kind))[:few] for kind in (0, 1)])
    both, toxic = np.zeros((2, width, width), np.float32)
    for at in range(0, len(rows), 1_000):
        part = rows[at : at + 1_000]
        has = np.zeros((len(part), width), np.float32)
        for row, example in zip(has, part):
            row[present[example][present[example] < width]] = 1
        both += has.T @ has
        has = has[label[part] == 1]
        toxic += has.T @ has
    logit = lambda share: np.log(share / (1 - share))
    telling = np.zeros(width, bool)
    single = (toxic.diagonal() + 0.5) / (both.diagonal() + 1)
    for i in range(width):
        added = 1 / (1 + np.exp(-(logit(single[i]) + logit(single))))
        expected = np.stack([added, single, np.full(width, single[i]), np.full(width, 0.5)])
        low, high = expected.min(0), expected.max(0)
        error = lambda share: np.sqrt(both[i] * share * (1 - share)) + 1e-6
        beyond = np.maximum((toxic[i] - both[i] * high) / error(high), (both[i] * low - toxic[i]) / error(low))
        telling |= (beyond >= MIN_PAIR_DEVIATION) & (np.arange(width) != i)
    return np.flatnonzero(telling)


def _constant(rate: float) -> FactorizationMachine:
    """A machine that gives every text the same score."""
    intercept = float(np.log(rate / (1 - rate))) if rate else -500.0
    return FactorizationMachine([], intercept, np.zeros(0), np.zeros((0, 1)))


def train(examples: DataFrame) -> FactorizationMachine:
    """Fit a machine on ``text`` and ``label`` (0 or 1).

    With one kind of label, or no term that tells them apart, every text gets
    the share of toxic examples as its score (0 without examples). Spark reads
    the texts and picks the terms; of each example only its label and the terms
    picked reach the driver, which fits the machine on them.
    """

    @F.pandas_udf("terms array<int>, signature array<int>")
    def described_by(texts: pd.Series) -> pd.DataFrame:
        find = _term_finder()
        found = [find(text) for text in texts]
        return pd.DataFrame({"terms": found, "signature": [_signature(terms) for terms in found]})

    # Near-copies count once: every word of a text copied often would look telling.
    described = stored(
        examples.select(
            F.col("label").cast("double").alias("label"), described_by(F.col("text").cast("binary")).alias("found")
        )
        .groupBy("label", "found.signature").agg(F.min("found.terms").alias("terms")),
        "term-sets",
    )
    n, toxic = described.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    rate = (toxic + 0.5) / (n + 1) if n else 0.0
    if not 0 < toxic < n:
        return _constant(rate)
    pooled = F.col("seen") / n
    error = F.sqrt(pooled * (1 - pooled) * (1 / toxic + 1 / (n - toxic)))
    difference = F.col("toxic") / toxic - (F.col("seen") - F.col("toxic")) / (n - toxic)
    frequent, telling = F.col("seen") >= max(2.0, MIN_PAIR_SHARE * n), F.abs(difference) / error >= MIN_DEVIATION
    counts = (
        described.select("label", F.explode("terms").alias("term"))
        .groupBy("term").agg(F.count("*").alias("seen"), F.sum("label").alias("toxic"))
        .where(F.col("seen") < n)
        .select("term", frequent.alias("frequent"), telling.alias("telling"))
        .where("frequent OR telling").orderBy(F.desc("frequent"), "term").toPandas()
    )
    number = {int(term): i for i, term in enumerate(counts["term"])}

    @F.pandas_udf("binary")
    def numbers(found: pd.Series) -> pd.Series:
        return pd.Series([np.array([number[t] for t in terms if t in number], np.int32).tobytes() for terms in found])

    examples = described.orderBy("label", "signature").select("label", numbers("terms").alias("numbers")).toPandas()
    present, label = [np.frombuffer(found, np.int32) for found in examples["numbers"]], examples["label"].to_numpy(np.float32)
    chosen = counts["telling"].to_numpy(bool)
    chosen[terms_telling_in_pairs(present, label, int(counts["frequent"].sum()))] = True
    if not chosen.any():
        return _constant(rate)
    new_number = (np.cumsum(chosen) - 1).astype(np.int32)
    present = [new_number[found[chosen[found]]] for found in present]
    return FactorizationMachine(counts["term"][chosen].tolist(), *_fit(present, label, int(chosen.sum())))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure scores on it: a third by hash of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with ``held_out``, ``score`` and ``predicted``.

    Learns from at most :data:`MAX_TRAINING_DOCUMENTS` documents that ``labels``
    marks (``toxic`` 0 or 1) and that are not held out; only their texts are
    looked at. Null and empty texts have no terms and are scored like any
    others. Null labels are ignored, repeated rows are scored one by one, and an
    input column with the name of a result column is replaced.
    """
    marked = labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id"), F.col("toxic").alias("label"))
    marked = marked.where(~held_out()).distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(
        MAX_TRAINING_DOCUMENTS
    )
    machine = train(documents.select("doc_id", "text").join(F.broadcast(marked), "doc_id"))

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        find = _term_finder(machine.numbers)
        return pd.Series([machine.score(find(text)) for text in texts], dtype="float64")

    return (
        documents.withColumn("held_out", held_out())
        .withColumn("score", scores(F.col("text").cast("binary")))
        .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
    )
