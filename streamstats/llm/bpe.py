"""Byte-pair encoding and decoding with a pair occurrence index.

Instead of rescanning words for every merge, a batch's different words are laid
out as one linked sequence of symbols. An index maps each mergeable pair to all
its positions; active ranks are taken in ascending order from a heap, all
positions of a pair are merged at once, and only the lists of the neighbouring
pairs are updated.

Texts are cut at white space. Each different piece is normalized and split into
words once, so a text is encoded by looking up its pieces.

Defined results: a null text counts as empty and gives no ids; special tokens
written out in a text become their ids. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Every Unicode white space character.
PIECES = re.compile("[^\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")
LATIN = re.compile("[!-~\xa1-\u024f]+")
# Byte-level vocabularies write a byte as the character of that number, or, where
# that one is not printable, as the next free one from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = dict(zip(sorted(set(range(256)) - PRINTABLE), range(256, 512)))
LETTERS_AT_ONCE = 8_000_000
MAX_PIECES = 500_000  # different pieces remembered between batches of a task


class PairIndexEncoder:
    """Encodes and decodes with the vocabulary and merges of a tokenizer definition (JSON)."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        model = parts["model"]
        if model["type"] != "BPE" or any(token["normalized"] for token in parts["added_tokens"]):
            raise ValueError("needs a BPE model whose added tokens are matched before normalization")
        rules = Tokenizer.from_str(definition)
        self.normalize = rules.normalizer.normalize_str if rules.normalizer else str
        self.rules = rules.pre_tokenizer
        steps = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
        is_plain = [step["type"] for step in steps] == ["Split", "ByteLevel"] and steps[0]["invert"] and not steps[1]["use_regex"]
        self.words = regex.compile(steps[0]["pattern"]["Regex"]) if is_plain else None
        vocab: dict[str, int] = model["vocab"]
        suffix: str = model.get("end_of_word_suffix") or ""
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left = np.array([vocab[a] for a, _ in merges])
        self.right = np.array([vocab[b] for _, b in merges])
        self.merged = np.array([vocab[a + b] for a, b in merges])
        keys = self.left << 32 | self.right
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        # Ids of the byte alphabet's characters, inside a word and at its end.
        self.letters = np.full((2, 512), -1)
        for token, i in vocab.items():
            if len(token) == 1:
                self.letters[0, ord(token)] = i
            if token.endswith(suffix) and len(token) == 1 + len(suffix):
                self.letters[1, ord(token[0])] = i
        self._forget()

    def _forget(self) -> None:
        self.codes: defaultdict[str, int] = defaultdict()
        self.codes.default_factory = self.codes.__len__  # a new piece gets the next number
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _active(self, symbols: np.ndarray, after: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions among ``at`` that start a mergeable pair, with their ranks, sorted by rank."""
        at = at[at >= 0]
        at = at[after[at] >= 0]
        pair = symbols[at] << 32 | symbols[after[at]]
        found = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        hit = self.keys[found] == pair
        at, rank = at[hit], self.ranks[found[hit]]
        order = np.argsort(rank, kind="stable")
        return at[order], rank[order]

    def merge(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Apply all merges to words laid end to end; -1 marks symbols merged away.

        ``last`` flags the final symbol of every word.
        """
        here = np.arange(len(symbols))
        after = np.where(last, -1, here + 1)
        before = np.where(np.r_[True, last[:-1]], -1, here - 1)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def file(at: np.ndarray, rank: np.ndarray) -> None:
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(rank)]):
                if end > start:
                    key = int(rank[start])
                    if key not in index:
                        index[key] = []
                        heapq.heappush(active, key)
                    index[key].append(at[start:end])

        file(*self._active(symbols, after, here))
        while active:
            rank = heapq.heappop(active)
            at = np.sort(np.concatenate(index.pop(rank)))
            at = at[np.r_[True, at[1:] != at[:-1]]]
            left, right = self.left[rank], self.right[rank]
            follower = after[at]
            at = at[(symbols[at] == left) & (follower >= 0) & (symbols[follower] == right)]
            if left == right and len(at) > 1:  # of overlapping pairs, every other one from the left
                number = np.arange(len(at))
                starts = np.r_[True, after[at[:-1]] != at[1:]]
                at = at[(number - np.maximum.accumulate(np.where(starts, number, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            rest = after[gone]
            symbols[at], symbols[gone] = self.merged[rank], -1
            after[at] = rest
            before[rest[rest >= 0]] = at[rest >= 0]
            file(*self._active(symbols, after, np.concatenate((before[at], at))))
        return symbols

    def split(self, text: str) -> list[str]:
        """Words of a normalized piece, in the vocabulary's byte alphabet.

        Latin text is split by the definition's pattern here. The library's own
        splitter is slower and takes the rest, as it knows an older Unicode.
        """
        if self.words and LATIN.fullmatch(text):
            found = self.words.findall(text)
            return found if text.isascii() else [w.encode().decode("latin-1").translate(BYTE_LETTERS) for w in found]
        return [word for word, _ in self.rules.pre_tokenize_str(text)]

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces that were not seen before and remember their ids."""
        words: list[str] = []
        sizes: list[int] = []  # words of every piece
        special: dict[int, int] = {}  # word number -> id
        # Pieces hold no white space, so one call normalizes them all.
        for piece, text in zip(pieces, self.normalize(" ".join(pieces)).split(" ")):
            start = len(words)
            if "<" in piece and self.special_pattern.search(piece):
                for part in filter(None, self.special_pattern.split(piece)):
                    if part in self.special:
                        special[len(words)] = self.special[part]
                        words.append("!")
                    else:
                        words += self.split(self.normalize(part))
            else:
                words += self.split(text)
            sizes.append(len(words) - start)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols, last = self.letters[0][letters], np.zeros(len(letters), bool)
        last[ends - 1] = True
        symbols[last] = self.letters[1][letters[last]]
        symbols[ends[list(special)] - 1] = list(special.values())
        merged = self.merge(symbols, last)
        kept = np.r_[0, np.cumsum(merged >= 0)]
        self.ends = np.r_[self.ends, self.ends[-1] + kept[np.r_[0, ends][np.cumsum(sizes)]]]
        self.ids = np.r_[self.ids, merged[merged >= 0].astype(np.uint32)]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of every text; pieces are learned for ``LETTERS_AT_ONCE`` of text at a time."""
        part = np.cumsum([0, *map(len, texts)])[:-1] // LETTERS_AT_ONCE
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist()
        for start, end in pairwise(cuts):
            yield from self._encode(texts[start:end])

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.codes) > MAX_PIECES:
            self._forget()
        known, code = len(self.codes), self.codes.__getitem__
        rows = [np.fromiter(map(code, PIECES.findall(text)), np.int32) for text in texts]
        if len(self.codes) > known:
            self._learn(list(islice(self.codes, known, None)))
        return [self._gather(row) for row in rows]

    def _gather(self, codes: np.ndarray) -> np.ndarray:
        starts, sizes = self.ends[codes], self.ends[codes + 1] - self.ends[codes]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]

    def decode(self, ids: np.ndarray) -> str:
        """Token strings joined by blanks, as for a definition without a decoder."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def round_trip(
    docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens, ids_sha256, decoded_sha256.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``; it is read
    once, where the job is started. Digests are of the ids as little-endian
    32-bit numbers and of the decoded text in UTF-8.
    """
    definition = read_definition(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = PairIndexEncoder(definition)
        for batch in batches:
            rows = [
                (len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
                for ids in encoder.encode(batch["text"].tolist())
            ]
            found = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            yield found.assign(doc_id=batch["doc_id"].to_numpy())

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInPandas(coded, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
