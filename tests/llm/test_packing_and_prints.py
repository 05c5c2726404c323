"""Packing, fingerprints and page furniture against plain versions on made-up input."""

from __future__ import annotations

import bisect
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from streamstats.llm import html_text, packing, simhash


def best_fit_decreasing(lengths, capacity):
    """How many sequences plain best-fit decreasing needs."""
    rooms, n = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(rooms, length)
        n += at == len(rooms)
        bisect.insort(rooms, (rooms.pop(at) if at < len(rooms) else capacity) - length)
    return n


@pytest.mark.parametrize("low,high,n", [(1, 257, 3000), (70, 190, 3000), (1, 60, 900), (130, 256, 500), (256, 257, 5), (1, 2, 1), (86, 171, 4000)])
def test_never_more_sequences_than_best_fit_decreasing(low, high, n):
    lengths = np.random.default_rng(low).integers(low, high, n)
    found, counts = np.unique(lengths, return_counts=True)
    plan = packing.plan_packing(found, counts, 256)
    assert plan.sequences <= best_fit_decreasing(lengths.tolist(), 256)
    filled, placed = np.zeros(plan.sequences, int), dict.fromkeys(found.tolist(), 0)
    rows = sorted(plan.rows)
    for (length, rank, first, each, _), following in zip(rows, [*rows[1:], (None,)]):
        assert rank == placed[length]
        end = following[1] if following[0] == length else counts[found.tolist().index(length)]
        for i in range(end - rank):
            filled[first + i // each] += length
        placed[length] = end
    assert filled.max() <= 256 and filled.sum() == lengths.sum()


def test_pieces_hold_the_ids_of_the_tokenizer_library(spark):
    draw = random.Random(2)
    texts = [None, "", " ", "naïve 東京 🙂\n\n  x", *(" ".join(draw.choices(["one", "two", "Über", "3.14"], k=draw.randrange(400))) for _ in range(20))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_padding()
    library.no_truncation()
    for r in packing.pack(docs, capacity=64).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [packing.END_TOKEN]
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())


@pytest.mark.parametrize("text", ["", " \t", "One", "one two", "A b c d E f g a b c", "ß É é\x0bx y z " * 9])
def test_fingerprint_bits_are_majorities(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("errors", [(0, 0, 3), (3, 0, 0), (2, 1, 0), (0, 1, 2), (1, 0, 2), (1, 1, 1), (0, 2, 0)])
def test_keys_meet_however_the_bits_are_spread(spark, errors):
    draw = random.Random(str(errors))
    pairs = []
    for _ in range(60):
        a = b = draw.getrandbits(64)
        for (at, n), flips in zip(simhash.SEGMENTS, errors):
            for bit in draw.sample(range(at, at + n), flips):
                b ^= 1 << bit
        pairs += [a, b]
    prints = np.array(pairs, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(list(enumerate(prints)), "node bigint, fp bigint")
    assert {(r.a, r.b) for r in simhash.near_pairs(df).collect()} == {(i, i + 1) for i in range(0, 120, 2)}


@pytest.mark.parametrize(
    "name", ["site-header", "header", "reader-comments", "user-comments", "post-comments", "gdpr-notice", "google-ad", "ad-slot"]
)
def test_page_text_without_named_surroundings(name):
    long = "Plain words of an article that go on for a good while. " * 5  # made up for the test
    page = f'<div id="{name}"><p>No</p></div><div class="post-header"><h1>Title</h1></div><p>{long}</p><p>{long}</p><p>© 2024 Example</p>'
    assert html_text.main_text(page) == "\n".join(["Title", long.strip(), long.strip()])
