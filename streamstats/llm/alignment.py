"""Alignment of two tokenizers' tokens over the same texts.

Both vocabularies cut a text's bytes into tokens. Offsets where tokens of both
end cut the text into groups, the smallest stretches that both describe with
whole tokens; the two tokens that end there are linked. Tokens that are linked
often over the whole corpus are the best counterparts of each other.

All documents of a part are merged in lockstep: one vector holds the place that
every document has reached in both token lists, each step moves all of them past
their nearest token end, and documents that are through are taken out. Long
texts enter as several stretches, so no text keeps the others waiting.

How often a pair is linked is only known for the whole corpus. Each part sends
its different pairs with their counts, gets back the corpus's counts of these
pairs, and looks them up for its documents, so links themselves never move by
pair.

Defined results: a text that is null or empty, or that a vocabulary does not
give back byte for byte, has no tokens: zeros and an empty digest. Special
tokens written out in a text are plain text. Rows with the same id or none are
rows of their own; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from streamstats.llm.bpe import read_definition
from streamstats.llm.byte_tokens import ByteTokenizer
from streamstats.llm.staging import staged

SPACE = "▁"  # how the piece vocabulary writes a space
BREAKS = "\\t-\\f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"  # white space but for space and \\r
LETTERS = f"[^ \\r{BREAKS}]"
# A text is encoded word by word, each with the white space before it, as no token
# joins a letter to white space after it. Only a carriage return may be joined so.
WORDS = re.compile(f"[ \\r{BREAKS}]*{LETTERS}+(?:\\r[ \\r{BREAKS}]*{LETTERS}*)*|[ \\r{BREAKS}]+")
PART_BYTES = 1 << 20
STRETCH = 4096  # bytes that one place of the state vector merges
MAX_KNOWN = 500_000  # tokens of words remembered between parts

PART = (
    "part bigint, doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
    "links binary, pairs array<bigint>, times array<bigint>"
)
RESULT = "doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


def merge_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the A and B tokens that end together, in order.

    Token ends are ascending; each stretch (start, stop] is merged on its own.
    """
    a, b = np.searchsorted(ends_a, starts, "right"), np.searchsorted(ends_b, starts, "right")
    last_a, last_b = np.searchsorted(ends_a, stops, "right"), np.searchsorted(ends_b, stops, "right")
    partner = np.full(len(ends_a), -1)  # of each A token, the B token that ends with it
    while True:
        going = (a < last_a) & (b < last_b)
        if not going.all():
            a, b, last_a, last_b = a[going], b[going], last_a[going], last_b[going]
        if not len(a):
            break
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        partner[a[cut]] = b[cut]
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
    linked = np.flatnonzero(partner >= 0)
    return linked, partner[linked]


def grouped_ids(numbers: list[bytes], ids_a: np.ndarray, ids_b: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[bytes, np.ndarray]:
    """``a1,a2|b1;a3|b2,b3;`` for groups that end with the tokens ``a`` and ``b``, and where each group ends.

    ``numbers`` holds every id three times: written with a comma, a bar and a semicolon after it.
    """
    of_a = np.repeat(np.arange(len(a)), np.diff(a, prepend=-1))
    of_b = np.repeat(np.arange(len(b)), np.diff(b, prepend=-1))
    place_a = np.arange(len(ids_a)) + np.r_[-1, b[:-1]][of_a] + 1
    place_b = np.arange(len(ids_b)) + a[of_b] + 1
    ids = np.empty(len(ids_a) + len(ids_b), np.int64)
    ids[place_a], ids[place_b] = ids_a, ids_b
    ids[place_a[a]] += len(numbers) // 3
    ids[place_b[b]] += len(numbers) // 3 * 2
    written = list(map(numbers.__getitem__, ids.tolist()))
    ends = np.cumsum(np.fromiter(map(len, written), np.int64, len(written)))
    return b"".join(written), ends[place_b[b]]


class _Vocabularies:
    """Both tokenizers, with the ids of words seen before."""

    def __init__(self, byte_definition: str, piece_model: bytes) -> None:
        self.bytes = ByteTokenizer(byte_definition)
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        self.is_by_word = not any(re.search(f"[^{SPACE}]{SPACE}|.[{BREAKS}]|[{BREAKS}].", name) for name in names)
        self.space = self.pieces.piece_to_id(SPACE)
        self.texts_b = [
            bytes([int(name[3:-1], 16)]) if self.pieces.is_byte(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)
        ]
        self.sizes = self.bytes.sizes, np.array([len(t) for t in self.texts_b])
        self.numbers = [b"%d%c" % (i, mark) for mark in b",|;" for i in range(max(map(len, self.sizes)))]
        self._forget()

    def _forget(self) -> None:
        self.words: defaultdict[str, int] = defaultdict()
        self.words.default_factory = self.words.__len__  # a new word gets the next number
        self.ids = [np.empty(0, np.int64), np.empty(0, np.int64)]
        self.ends = [np.zeros(1, np.int64), np.zeros(1, np.int64)]
        self.is_whole = np.empty(0, bool)

    def _piece_ids(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; the piece tokenizer puts a space before what it is given, but none before nothing."""
        ids = self.pieces.encode([word[word[0] == " " :] for word in words], num_threads=1)
        return [found[word[0] != " " :] if word != " " else [self.space] for word, found in zip(words, ids)]

    def _learn(self, words: list[str]) -> None:
        rows = [[self.bytes.encode(word, special=False) for word in words], self._piece_ids(words)]
        whole = [word.encode() == b"".join(map(self.texts_b.__getitem__, ids)) for word, ids in zip(words, rows[1])]
        self.is_whole = np.r_[self.is_whole, np.array(whole, bool)]
        for side, found in enumerate(rows):
            self.ids[side] = np.concatenate([self.ids[side], *found], dtype=np.int64, casting="unsafe")
            self.ends[side] = np.r_[self.ends[side], self.ends[side][-1] + np.cumsum(list(map(len, found)))]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Which texts have tokens; the ids of both vocabularies end to end; and the tokens of each text by vocabulary."""
        if max(map(len, self.ids)) > MAX_KNOWN:
            self._forget()
        known, number = len(self.words), self.words.__getitem__
        split = WORDS.findall if self.is_by_word else lambda text: [text]
        rows = [np.fromiter(map(number, split(" " + text)), np.int64) if text else np.empty(0, np.int64) for text in texts]
        if len(self.words) > known:
            self._learn(list(islice(self.words, known, None)))
        has_tokens = np.array([len(row) > 0 and bool(self.is_whole[row].all()) for row in rows], bool)
        rows = [row if ok else row[:0] for row, ok in zip(rows, has_tokens)]
        of_text = np.repeat(np.arange(len(rows)), list(map(len, rows)))
        words = np.concatenate(rows) if rows else np.empty(0, np.int64)
        ids, counts = [], []
        for known_ids, ends in zip(self.ids, self.ends):
            starts, sizes = ends[words], ends[words + 1] - ends[words]
            ids.append(known_ids[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())])
            counts.append(np.bincount(of_text, sizes, len(rows)).astype(np.int64))
        return has_tokens, ids, np.array(counts)


def align_part(vocabularies: _Vocabularies, texts: list[str | None]) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Per text its counts, digest and links; the part's different id pairs and how often each is linked.

    Links are numbers in the list of pairs; a pair is the A id times 2^32 plus the B id.
    """
    has_tokens, (ids_a, ids_b), (n_a, n_b) = vocabularies.encode(texts)
    ends_a, ends_b = (np.cumsum(sizes[ids]) for sizes, ids in zip(vocabularies.sizes, (ids_a, ids_b)))
    text_ends = np.r_[0, ends_a][np.cumsum(n_a)]  # both vocabularies cover the same bytes
    stretches = -(-np.diff(text_ends, prepend=0) // STRETCH)
    of_text = np.repeat(np.arange(len(texts)), stretches)
    turn = np.arange(len(of_text)) - (np.cumsum(stretches) - stretches)[of_text]
    starts = np.r_[0, text_ends[:-1]][of_text] + turn * STRETCH
    a, b = merge_in_lockstep(ends_a, ends_b, starts, np.minimum(starts + STRETCH, text_ends[of_text]))
    pairs, links, times = np.unique(ids_a[a] << 32 | ids_b[b], return_inverse=True, return_counts=True)
    kind = np.min_scalar_type(max(len(pairs) - 1, 0))
    groups = np.searchsorted(ends_a[a], text_ends, "right")  # groups up to the end of each text
    text, group_ends = grouped_ids(vocabularies.numbers, ids_a, ids_b, a, b)
    at = np.r_[0, group_ends][np.r_[0, groups]]
    digests = [hashlib.sha256(text[i : j - 1]).hexdigest() if ok else "" for ok, i, j in zip(has_tokens, at, at[1:])]
    cuts = np.r_[0, groups]
    rows = pd.DataFrame(
        {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.diff(cuts),
            "groups_sha256": digests,
            "links": [bytes([kind.itemsize]) + links[i:j].astype(kind).tobytes() for i, j in zip(cuts, cuts[1:])],
        }
    )
    return rows, pairs, times


def align_tokens(
    docs: DataFrame,
    byte_path: str | None = None,
    piece_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document, the tokens of a byte-level (A) and a piece (B) vocabulary and how they align.

    Returns doc_id; n_a and n_b (tokens); n_groups; n_links; n_best (links whose
    pair is the most frequent one of its B token over all documents, ties
    included); count_sum (how often the pairs of its links are linked over all
    documents, added up); groups_sha256 (of the groups' ids, ``a1,a2|b1;a3|b2``).
    The paths default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in
    ``TOKENIZER_DIR``.
    """
    definition = read_definition(byte_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with open(piece_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), (F.spark_partition_id().cast("bigint") * 2**32).alias("part"))
    kind = dict(rows.dtypes)["doc_id"]

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabularies = _Vocabularies(definition, model)
        number = 0
        for batch in batches:
            bytes_before = np.cumsum([len(t) if t else 0 for t in batch["text"]])
            for _, part in batch.groupby(bytes_before // PART_BYTES, sort=False):
                found, pairs, times = align_part(vocabularies, part["text"].tolist())
                key = part["part"].iloc[0] + number
                number += 1
                found.insert(0, "doc_id", part["doc_id"].to_numpy())
                found.insert(0, "part", key)
                yield found.assign(pairs=None, times=None)
                yield pd.DataFrame({**dict.fromkeys(found.columns), "part": [key], "pairs": [pairs], "times": [times]})

    parts = staged(rows.mapInPandas(aligned, PART.format(kind=kind)), "token-links")
    found = parts.filter("pairs is not null").select("part", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("part", "p.*")
    counts = found.groupBy("pairs").agg(F.sum("times").alias("count"))
    best = counts.groupBy(F.col("pairs").bitwiseAND(F.lit(2**32 - 1)).alias("b")).agg(F.max("count").alias("best"))
    ranked = counts.withColumn("b", F.col("pairs").bitwiseAND(F.lit(2**32 - 1))).join(best, "b").select("pairs", "count", (F.col("count") == F.col("best")).alias("is_best"))

    def summed(texts: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs.sort_values("pairs")
        count, is_best = pairs["count"].to_numpy(np.int64), pairs["is_best"].to_numpy(bool)
        links = [np.frombuffer(x, f"u{x[0]}", offset=1) for x in map(bytes, texts["links"])]
        return texts.drop(columns=["part", "links"]).assign(
            n_links=list(map(len, links)),
            n_best=[int(is_best[x].sum()) for x in links],
            count_sum=[int(count[x].sum()) for x in links],
        )

    texts = parts.filter("pairs is null").drop("pairs", "times")
    answers = found.select(F.col("part").alias("asked_by"), "pairs").join(ranked, "pairs")
    return texts.groupBy("part").cogroup(answers.groupBy("asked_by")).applyInPandas(summed, RESULT.format(kind=kind))
