"""Grouping spelling variants: words that differ by one letter, one of them much more frequent.

Comparing all words of a vocabulary is out of the question, and so is looking up
every string that one edit makes of a word: there are as many as letters in the
alphabet for each place. So letters are first reduced to a few symbols. Two words
one edit apart have reduced words at most one edit apart, of which there are few.
These are looked up among the reduced words of the vocabulary, and each pair found
is compared letter by letter.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmforge.llm.decontamination import ASCII_UPPER
from pmforge.llm.storage import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 6
MIN_COUNT = 5
# How many times as frequent as a variant its form is at least.
DOMINANCE = 5
SYMBOLS = 8
# A reduced word is one number: the sum of its symbols times powers of this, modulo 2^64.
BASE = 0x9E3779B97F4A7C15


def document_words(documents: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Every run of Latin letters in the texts, A-Z in lower case: ``doc_id`` and ``word``, one row for each place."""
    lowered = F.translate("text", ASCII_UPPER, ASCII_UPPER.lower())
    words = F.regexp_extract_all(lowered, F.lit(LETTERS.replace("+", f"{{{min_letters},}}+")), F.lit(0))
    return documents.select("doc_id", F.explode(words).alias("word"))


def _powers(n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.append(np.uint64(1), np.full(n, BASE, np.uint64)), dtype=np.uint64)


def reduced_keys(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the reduced words, all of one length, and of those that one edit makes of each.

    Of two words that an edit joins, one finds the other: edits delete a symbol or raise it. Lowering and
    inserting are the same edits seen from the other word.
    """
    n = len(words[0])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), n)
    symbols = (letters % SYMBOLS + 1).astype(np.uint64)
    powers = _powers(n)
    before = np.cumsum(symbols * powers[:n], 1, dtype=np.uint64)
    own = before[:, -1:]
    inverse = np.uint64(pow(BASE, -1, 1 << 64))
    deleted = before - symbols * powers[:n] + (own - before) * inverse
    # Deleting any of several equal symbols in a row is the same.
    repeated = np.column_stack([symbols[:, 1:] == symbols[:, :-1], np.zeros(len(words), bool)])
    edited = [np.where(repeated, own, deleted)]
    for up in range(1, SYMBOLS):
        edited.append(np.where(symbols + np.uint64(up) <= SYMBOLS, own + np.uint64(up) * powers[:n], own))
    return own[:, 0].astype(np.int64), np.column_stack([own, *edited]).astype(np.int64)


def _keys(words: pd.Series) -> pd.DataFrame:
    own, near = pd.Series(0, words.index), pd.Series([None] * len(words), words.index, dtype=object)
    for _, same_length in words.groupby(words.str.len()):
        numbers, edited = reduced_keys(same_length.tolist())
        own[same_length.index] = numbers
        near[same_length.index] = pd.Series([np.unique(keys) for keys in edited], same_length.index, dtype=object)
    return pd.DataFrame({"own": own, "near": near})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words that one inserted, deleted or replaced letter tells apart, each pair in both orders.

    ``vocabulary`` has distinct words, none of them empty, in ``word`` and their counts in ``n``. Returns
    ``word``, ``near`` and ``near_n``, the count of ``near``.
    """
    keys = F.pandas_udf(_keys, "own long, near array<long>")
    counted = F.struct("word", "n")
    keyed = stored(
        vocabulary.select(counted.alias("a"), keys("word").alias("keys")).select("a", "keys.*"), "reduced-words"
    )
    seekers = keyed.select("a", F.col("own").alias("home"), F.explode("near").alias("own"))
    # Words with equal reduced words find each other twice.
    once = (F.col("own") != F.col("home")) | (F.col("a.word") < F.col("b.word"))
    pairs = seekers.join(keyed.select(F.col("a").alias("b"), "own"), "own").where(
        once & (F.levenshtein("a.word", "b.word", 1) == 1)
    )
    both = F.array(*[F.struct(F.col(x).alias("x"), F.col(y).alias("y")) for x, y in ("ab", "ba")])
    return pairs.select(F.explode(both).alias("pair")).select(
        F.col("pair.x.word").alias("word"), F.col("pair.y.word").alias("near"), F.col("pair.y.n").alias("near_n")
    )


def spelling_variants(
    words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, dominance: int = DOMINANCE
) -> DataFrame:
    """Each frequent word with the form it is a variant of, and the root that forms lead to.

    ``words`` has a row for each occurrence of a ``word``, as from :func:`document_words`; nulls and other
    columns are ignored. Words of at least ``min_letters`` letters that occur ``min_count`` times take part.
    A word's ``form`` is the most frequent word one letter away, ties to the first in code-point order, if
    that occurs at least ``dominance`` times as often. ``n`` and ``form_n`` count occurrences, ``n_near``
    the words one letter away. An empty table gives an empty result.
    """
    vocabulary = stored(
        words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count),
        "vocabulary",
    )
    most_frequent = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n"))
    best = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), most_frequent.alias("best"))
    found = vocabulary.join(best, "word", "left").withColumn("form_n", F.col("best.near_n"))
    has_form = F.col("form_n") >= dominance * F.col("n")
    found = stored(
        found.select(
            "word", F.when(has_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, F.col("form_n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    # Forms are ever more frequent, so they lead to a root in a few steps; each round doubles the steps taken.
    leads = stored(found.where("form is not null").select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = leads.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if leads.join(further, "root", "left_semi").isEmpty():
            break
        leads = stored(
            leads.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots"
        )
    return found.join(leads, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
