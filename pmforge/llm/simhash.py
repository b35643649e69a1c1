"""Near-duplicate documents by SimHash fingerprints, matched through a Golay code.

Two documents are linked if their 64-bit fingerprints differ in at most three
bits. To find such pairs without comparing all, a fingerprint is cut into three
segments. Three errors leave at most one error in two of the segments at
least, so the pair agrees closely on one of the three pairs of segments.

"Closely" becomes equality through the perfect binary Golay code of length 23,
in which every 23-bit word lies within three bits of exactly one codeword. If
two segments differ in at most one bit, then the codeword nearest to the one is
within four bits of the other. A word has one or six codewords that near. So
each fingerprint is filed under the nearest codewords of a pair of segments,
looked up under all combinations of near ones, and the pairs that meet are
verified by counting differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pmforge.llm.components import connected_components
from pmforge.llm.storage import row_key, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Bits of each segment, from the lowest.
SEGMENTS = (22, 21, 21)
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the Golay code.
GENERATOR = 0b101011100011
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: bit i is 1 if set in over half of its shingles' hashes.

    Words are what stands between ASCII white space, with A-Z in lower case. A
    text with fewer words than a shingle has is one shingle; none gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, CHUNK):  # bounds the memory that a very long text takes
        part = words[start : min(start + CHUNK, n) + shingle_words - 1]
        if len(words) < shingle_words:
            shingles = [b" ".join(words)]
        else:
            shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words, as polynomials, by the code's generator."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


def _error_patterns() -> np.ndarray:
    """For each syndrome, the one or six patterns of up to four errors; lightest first, padded with -1."""
    light = np.array([sum(1 << b for b in bits) for k in range(5) for bits in combinations(range(23), k)])
    table = np.full((1 << 11, 6), -1, np.int64)
    filled = np.zeros(1 << 11, np.int64)
    for pattern, syndrome in zip(light, _syndromes(light)):
        table[syndrome, filled[syndrome]] = pattern
        filled[syndrome] += 1
    return table


ERROR_PATTERNS = _error_patterns()


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Numbers (12 bits) of the codewords within four bits of each word; the nearest first, padded with -1."""
    patterns = ERROR_PATTERNS[_syndromes(words)]
    return np.where(patterns < 0, -1, (words[:, None] ^ patterns) >> 11)


def _keys(batches: Iterator[pd.DataFrame], nearest_only: bool) -> Iterator[pd.DataFrame]:
    """Keys of each fingerprint: pair of segments, and a codeword number of either."""
    for batch in batches:
        for at in range(0, len(batch), CHUNK):
            prints = batch["fingerprint"].to_numpy(np.int64)[at : at + CHUNK]
            near, low = [], 0
            for bits in SEGMENTS:
                codewords = near_codewords(prints >> low & ((1 << bits) - 1))
                near.append(codewords[:, :1] if nearest_only else codewords)
                low += bits
            for number, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
                keys = number << 24 | near[i][:, :, None] << 12 | near[j][:, None, :]
                real = (near[i][:, :, None] >= 0) & (near[j][:, None, :] >= 0)
                yield pd.DataFrame({0: keys[real], 1: prints[np.nonzero(real)[0]]})


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of different fingerprints with at most ``max_bits`` differing bits.

    ``prints`` has distinct values in ``fingerprint``. A pair may come more than once.
    Both sides of the join grow with ``prints``, so neither is broadcast.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the segments guarantee matches up to {MAX_BITS} bits only")
    prints = prints.select("fingerprint")
    filed = prints.mapInPandas(partial(_keys, nearest_only=True), "filed long, a long")
    sought = prints.mapInPandas(partial(_keys, nearest_only=False), "sought long, b long")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return filed.hint("merge").join(sought, (F.col("filed") == F.col("sought")) & (F.col("a") < F.col("b")) & near).select("a", "b")


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document row: ``doc_id``, ``document``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to. Documents with one
    fingerprint are one node of the search, so thousands of copies cost no more
    than one. Null and empty texts have fingerprint 0 and are linked like any
    others; documents without id take part, and get a null component only
    where no linked document has an id.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    prints = stored(
        documents.select(
            "doc_id", row_key("doc_id", "text").alias("document"),
            fingerprints(F.col("text").cast("binary")).alias("fingerprint"),
        ),
        "fingerprints",
    )
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    linked = connected_components(fingerprint_links(classes, max_bits)).withColumnRenamed("node", "fingerprint")
    # In tables of their own, so that the joins can split a large component, and a fingerprint that many documents share.
    smallest = stored(
        linked.join(classes.hint("merge"), "fingerprint").groupBy("component").agg(F.min("first_id").alias("component_id")),
        "smallest-ids",
    )
    resolved = stored(
        classes.join(linked.join(smallest.hint("merge"), "component").hint("merge"), "fingerprint", "left").select(
            "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
        ),
        "fingerprint-components",
    )
    return prints.join(resolved.hint("merge"), "fingerprint").select("doc_id", "document", "fingerprint", "component_id")


def one_per_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with only the smallest id of each group of near-duplicates, columns unchanged.

    Exact repeats of that row go too. Documents without id stay if no linked
    document has an id.
    """
    groups = near_duplicates(documents, shingle_words, max_bits)
    chosen = (
        groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .select(F.col("document").alias("_chosen")).distinct()
    )
    repeat = F.row_number().over(Window.partitionBy("_chosen").orderBy("_chosen"))
    return (
        documents.join(chosen.hint("merge"), row_key("doc_id", "text") == F.col("_chosen"))
        .withColumn("_repeat", repeat)
        .where(F.col("_repeat") == 1)
        .select(*documents.columns)
    )
