"""Periodic runs against trying every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from streamstats.llm import runs


def all_runs(words: list[str], least: int = 12) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, is_same in enumerate(same):
            if is_same and start is None:
                start = i
            if not is_same and start is not None:
                if i + period - start >= max(least, 2 * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def looping_text(rng: random.Random) -> list[str]:
    """Made-up words that repeat themselves in stretches."""
    letters, words = "abcdefgh"[: rng.randint(1, 8)], []
    while len(words) < rng.randint(0, 250):
        words += rng.choices(letters, k=rng.randint(1, 40)) * rng.choice([1, 1, 2, 3, 9])
    return words[: len(words) - rng.randint(0, 3)]


def test_runs_equal_those_of_every_period():
    rng = random.Random(1)
    for _ in range(40):
        texts = [looping_text(rng) for _ in range(rng.randint(1, 5))]
        for words, (found, collapsed) in zip(texts, runs.collapse_part([" ".join(w) for w in texts], 12)):
            assert found == all_runs(words)
            gone = {i for start, length, period in found for i in range(start + period, start + length)}
            assert collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_blocks_are_found_by_correlation():
    rng = np.random.default_rng(3)
    windows = rng.integers(1, runs.PRIME, (5, 24), dtype=np.uint64)
    at = [0, 3, 16, 7, 9]
    blocks = np.array([w[i : i + 8] for w, i in zip(windows, at)])
    row, offset = runs.places_of_blocks(blocks, windows)
    assert row.tolist() == [0, 1, 2, 3, 4] and offset.tolist() == at


def test_report_of_odd_rows(spark):
    loop = "x y z " * 30
    rows = [(1, None), (1, ""), (None, " \t\n"), (4, loop), (4, loop), (5, "\x0bone two\xa0three"), (6, "w " * 70_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'clash' AS runs", "0 AS collapsed")
    found = sorted(runs.run_report(docs).collect(), key=lambda r: (r.doc_id or 0, r.n_runs))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert [r.n_runs for r in found] == [0, 0, 0, 1, 1, 0, 1]
    assert all(r.runs_sha256 == r.collapsed_sha256 == digest("") and r.start is None for r in found[:3])
    assert found[3] == found[4] and found[3][2:6] == (0, 90, 3, 30_000)
    assert (found[3].runs_sha256, found[3].collapsed_sha256) == (digest("0,90,3\n"), digest("x y z"))
    assert found[5].collapsed_sha256 == digest("one two\xa0three")
    assert found[6][2:6] == (0, 70_000, 1, 70_000_000) and found[6].collapsed_sha256 == digest("w")
    assert runs.run_report(docs.limit(0)).count() == 0
