"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint's 64 bits are cut into three segments. The perfect binary Golay
code puts every 23-bit word within three flips of exactly one codeword, so a
segment is decoded to the index of its codeword, and, where it lies three flips
away, also to the five codewords at four flips. Two segments that differ in at
most one bit then always share the nearest codeword of either one.

Three differing bits spread over three segments in one of two ways. Either one
segment is equal and another differs in at most one bit: the key is the equal one
with the codeword of the other. Or each segment differs in one bit: the key is the
codewords of two with the half of the third that is equal. Keys so hold 33 bits or
more, and few fingerprints share one by chance in a corpus of billions. A row is
filed under nearest codewords and looked up under all near ones. Every candidate
is verified on all 64 bits.

Defined results: a null text counts as empty; texts without a word have
fingerprint zero and are linked like any other; equal texts share a fingerprint
and are joined once. An empty table gives an empty result. Extra columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamstats.llm.components import connected_components
from streamstats.llm.staging import staged, with_row_keys

HASH_SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # (first bit, bits)
HALF = 10  # bits in the lower half of the last segment
GOLAY_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
MAX_BITS = 3


def _shingle_hashes(text: str, width: int) -> np.ndarray:
    """XXH64 of every run of ``width`` words, repeats included."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    if len(words) < width:
        return np.array([xxhash.xxh64_intdigest(joined, HASH_SEED)], np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes).tolist()
    digest = xxhash.xxh64_intdigest
    spans = zip(starts, ends[width - 1 :].tolist())
    return np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)


def fingerprint(text: str | None, width: int = 3) -> int:
    """64-bit SimHash: a bit is set if it is set in over half the shingle hashes."""
    hashes = _shingle_hashes(text or "", width)
    if not len(hashes):
        return 0
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):  # long texts in slices of bounded size
        part = hashes[at : at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fp): the fingerprint of every document as a signed long."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = np.array([fingerprint(t, width) for t in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": fps})

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInPandas(hashed, "doc_id bigint, fp bigint")


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit polynomials by the code's generator: the syndrome."""
    left = words.copy()
    for bit in range(22, 10, -1):
        left = np.where(left >> bit & 1, left ^ (GOLAY_GENERATOR << (bit - 11)), left)
    return left


def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Syndrome of every value of the upper 12 bits, and per syndrome six flips.

    The first flip pattern leads to the nearest codeword. The other five lead to
    the codewords at four flips, or are -1 where the nearest is closer than three.
    """
    flips = np.full((2048, 6), -1, np.int64)
    filled = np.zeros(2048, np.int64)
    leader = np.zeros(2048, np.int64)  # flips to the nearest codeword
    for size in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), size)], np.int64)
        for pattern, syndrome in zip(patterns.tolist(), _remainders(patterns).tolist()):
            if size < 4:
                leader[syndrome] = size
            if size < 4 or leader[syndrome] == 3:
                flips[syndrome, filled[syndrome]] = pattern
                filled[syndrome] += 1
    return _remainders(np.arange(4096, dtype=np.int64) << 11), flips


def codeword_indices(words: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """(n, 6) codeword indices near each 23-bit word, nearest first, -1 for none."""
    upper, flips = tables
    near = flips[upper[words >> 11] ^ (words & 2047)]
    return np.where(near < 0, -1, (words[:, None] ^ near) >> 11)


def lookup_keys(prints: DataFrame) -> DataFrame:
    """Explode each distinct fingerprint (node, fp) into its (key, filed, node, fp) rows."""
    tables = golay_tables()

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = batch["fp"].to_numpy(np.int64).view(np.uint64)
            parts = [((bits >> np.uint64(at)) & np.uint64((1 << n) - 1)).astype(np.int64)[:, None] for at, n in SEGMENTS]
            near = [codeword_indices(part[:, 0], tables) for part in parts]
            rows, keys, filed = [], [], []

            def add(kind: int, is_filed: bool, *fields: np.ndarray) -> None:
                """Keys of a kind from 12-bit codeword indices and a segment or half of one last."""
                key, known = np.int64(kind), True
                for field, width in zip(fields, [12] * (len(fields) - 1) + [22]):
                    key, known = key << width | field, known & (field >= 0)
                at, _ = np.nonzero(known)
                rows.append(at)
                keys.append(key[known])
                filed.append(np.full(len(at), is_filed))

            for kind, (equal, other) in enumerate(permutations(range(3), 2)):
                add(kind, True, near[other][:, :1], parts[equal])
                add(kind, False, near[other], parts[equal])
            for kind, half in enumerate((parts[2] >> HALF, parts[2] & ((1 << HALF) - 1)), start=6):
                add(kind, True, near[0][:, :1], near[1], half)
                add(kind, False, near[0], near[1][:, :1], half)
            at = np.concatenate(rows)
            yield pd.DataFrame(
                {
                    "key": np.concatenate(keys),
                    "filed": np.concatenate(filed),
                    "node": batch["node"].to_numpy()[at],
                    "fp": batch["fp"].to_numpy()[at],
                }
            )

    return prints.select("node", "fp").mapInPandas(keyed, "key bigint, filed boolean, node bigint, fp bigint")


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in at most ``max_bits`` bits."""
    if max_bits > MAX_BITS:
        raise ValueError(f"the keys find pairs of up to {MAX_BITS} differing bits")
    keys = staged(lookup_keys(prints), "fingerprint-keys")
    filed = keys.filter("filed").select("key", F.col("node").alias("a"), F.col("fp").alias("fp_a"))
    looked_up = keys.filter("not filed").select("key", F.col("node").alias("b"), F.col("fp").alias("fp_b"))
    close = F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b"))) <= max_bits
    return filed.join(looked_up, "key").filter((F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, width: int = 3, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return doc_id, fingerprint (hex) and component_id for every document.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; the component is named by the smallest id that links reach. Equal
    fingerprints are collapsed before anything is compared.
    """
    prints = staged(fingerprints(docs, width, id_col, text_col), "fingerprints")
    nodes = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    linked = connected_components(near_pairs(nodes.filter("node is not null"), max_bits))
    named = nodes.join(linked, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_component(docs: DataFrame, width: int = 3, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each component, with all its columns."""
    keyed, key = with_row_keys(docs)
    ids = keyed.select(F.col(key).alias("doc_id"), F.col(id_col).cast("bigint").alias("_id"))
    rank = F.struct(F.col("_id").isNull().alias("unnamed"), "_id", "doc_id")
    found = near_duplicates(keyed, width, max_bits, key, text_col).join(ids, "doc_id")
    stay = found.groupBy("component_id").agg(F.min(rank).alias("best")).select(F.col("best.doc_id").alias(key))
    return keyed.join(stay, key, "left_semi").drop(key)
