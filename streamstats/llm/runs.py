"""Periodic runs of words, by block convolution.

A run is a stretch of words that repeats itself with a smallest period ``q``,
at least twice, and that no neighbouring word extends. Looping text of this kind
is found without trying all periods:

1. At dyadic scales, texts are cut into blocks. A run whose period lies between
   two and four blocks holds a whole block in its first period, and that block
   stands again one period later.
2. A number theoretic transform correlates every block with the words after it.
   The sum of squared differences at a distance is zero where the block stands
   again. Sums are exact integers modulo a prime, so none is missed, and a sum
   that only the prime divides is refuted by the next step.
3. Each distance found seeds an extension to both sides, word by word, which
   gives the run or shows that there is none.

Blocks that hold a word which does not come again within reach can't stand again
and are left out; in plain prose that is nearly all of them.

Defined results: a null text counts as empty and has no runs. Rows with the same
id or none are rows of their own; extra columns are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile("[^ \t-\r]+")
PRIME = 2013265921  # 15 * 2^27 + 1: has roots of unity for transforms of up to 2^27 words
GENERATOR = 31
LETTERS_PER_PART = 2 << 20
WORDS_PER_TRANSFORM = 1 << 17  # held by the rows of one call

FOUND = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _reduced(x: np.ndarray) -> np.ndarray:
    return x - x // np.uint64(PRIME) * np.uint64(PRIME)


@lru_cache(64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """Powers 0 to size/2 - 1 of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, _reduced(powers * np.uint64(pow(root, len(powers), PRIME)))])
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """Number theoretic transform of each row; frequencies come in bit-reversed order."""
    n, size = rows.shape
    half = size // 2
    while half:
        parts = rows.reshape(n, -1, 2, half)
        low, high = parts[:, :, 0], parts[:, :, 1]
        rows = np.stack([_reduced(low + high), _reduced((low + np.uint64(PRIME) - high) * _roots(2 * half, False))], axis=2)
        half //= 2
    return rows.reshape(n, size)


def _restored(rows: np.ndarray) -> np.ndarray:
    """Inverse of ``_transform``."""
    n, size = rows.shape
    half = 1
    while half < size:
        parts = rows.reshape(n, -1, 2, half)
        low, high = parts[:, :, 0], _reduced(parts[:, :, 1] * _roots(2 * half, True))
        rows = np.stack([_reduced(low + high), _reduced(low + np.uint64(PRIME) - high)], axis=2)
        half *= 2
    return _reduced(rows.reshape(n, size) * np.uint64(pow(size, -1, PRIME)))


def places_of_blocks(blocks: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, offset) where a row's block may stand in its window: the sum of squared differences is 0.

    Both hold numbers below the prime; a window is shorter than twice a power of
    two, the size of the transform.
    """
    size, width = blocks.shape[1], windows.shape[1]
    transform = 1 << (width - 1).bit_length()
    padded = np.zeros((2, len(blocks), transform), np.uint64)
    padded[0, :, -np.arange(size)] = blocks.T  # reversed, so that the product correlates
    padded[1, :, :width] = windows
    product = _restored(_reduced(_transform(padded[0]) * _transform(padded[1])))[:, : width - size + 1]
    squares = np.cumsum(np.pad(_reduced(windows * windows), ((0, 0), (1, 0))), axis=1)
    differences = _reduced(squares[:, size:] - squares[:, :-size] + _reduced(blocks * blocks).sum(axis=1)[:, None]) + np.uint64(2 * PRIME) - 2 * product
    return np.nonzero(_reduced(differences) == 0)


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """Number of equal elements from the start."""
    most, done, step = min(len(left), len(right)), 0, 32
    while done < most:
        same = left[done : done + step][: most - done] == right[done : done + step][: most - done]
        if not same.all():
            return done + int(same.argmin())
        done, step = min(done + step, most), 2 * step
    return most


def periodic_runs(words: np.ndarray, text_ends: np.ndarray, least: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs of ``least`` words or more in texts laid end to end.

    ``words`` are numbers, equal for equal words; the last word of each text is
    one that stands nowhere else. Runs come by period, then start.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(n, n)  # how far on each word stands again
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    # Well mixed numbers: the words' own are small and near each other.
    values = np.random.default_rng(11).integers(1, PRIME, int(words.max(initial=0)) + 1, dtype=np.uint64)[words]
    text_end = np.repeat(text_ends, np.diff(text_ends, prepend=0))
    run_end, run_period = np.zeros(n, np.int64), np.ones(n, np.int64)  # the last run found at each place
    runs: dict[tuple[int, int], int] = {}  # (start, end) -> period; multiples of a period come after it
    longest = int(np.diff(text_ends, prepend=0).max(initial=0))
    size = 2
    while size == 2 or 4 * size < longest:
        # The smallest blocks also serve the periods below their reach.
        nearest, farthest = (1 if size == 2 else 2 * size), 4 * size - 1
        blocks = np.arange(0, n - nearest - size + 1, size)
        lost = np.r_[0, np.cumsum(again > farthest)]
        blocks = blocks[(lost[blocks + size] == lost[blocks]) & (blocks + nearest + size < text_end[blocks])]
        width = farthest - nearest + size
        at_once = max(1, WORDS_PER_TRANSFORM // (4 * size))
        for part in np.split(blocks, range(at_once, len(blocks), at_once)) if len(blocks) else []:
            inside = np.minimum(part[:, None] + nearest + np.arange(width), n - 1)
            row, offset = places_of_blocks(values[part[:, None] + np.arange(size)], values[inside])
            start, period = part[row], offset + nearest
            fits = start + period + size < text_end[start]
            start, period = start[fits], period[fits]
            inner = (start + period + size <= run_end[start]) & (period % run_period[start] == 0)
            start, period = start[~inner], period[~inner]
            by_period = np.lexsort((start, period))
            done, done_period = -1, 0
            for at, q in zip(start[by_period].tolist(), period[by_period].tolist()):
                if q == done_period and at < done or (at + q + size <= run_end[at] and q % run_period[at] == 0):
                    continue
                stop = at + _agreeing(words[at:], words[at + q :])
                first = at - _agreeing(words[:at][::-1], words[: at + q][::-1])
                done, done_period = max(stop, at + 1), q
                end = stop + q
                if end - first >= max(least, 2 * q) and (first, end) not in runs:
                    runs[first, end] = q
                    run_end[first:end], run_period[first:end] = end, q
        size *= 2
    return sorted((first, end - first, q) for (first, end), q in runs.items())


def collapse_part(texts: list[str], least: int) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """Per text its runs by start and period, and its words without the repetitions."""
    rows = [WORD.findall(text) for text in texts]
    codes: defaultdict[str, int] = defaultdict()
    codes.default_factory = codes.__len__  # a new word gets the next number
    sizes = np.array([len(row) + 1 for row in rows])
    ends = np.cumsum(sizes)
    words = np.empty(ends[-1], np.int64)
    for row, end in zip(rows, ends):
        words[end - len(row) - 1 : end - 1] = np.fromiter(map(codes.__getitem__, row), np.int64, len(row))
    words[ends - 1] = len(codes) + np.arange(len(rows))
    runs = periodic_runs(words, ends, least)
    change = np.zeros(len(words) + 1, np.int64)
    of_text: defaultdict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for (start, length, period), text in zip(runs, np.searchsorted(ends, [run[0] for run in runs], "right").tolist()):
        change[start + period] += 1
        change[start + length] -= 1
        of_text[text].append((start - int(ends[text] - sizes[text]), length, period))
    stays = np.cumsum(change) == 0
    for i, (row, end) in enumerate(zip(rows, ends)):
        kept = compress(row, stays[end - len(row) - 1 : end - 1].tolist()) if i in of_text else row
        yield of_text[i], " ".join(kept)


def collapse_runs(docs: DataFrame, least: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return doc_id, ``runs`` of at least ``least`` words, and ``collapsed``: the text with one period of each.

    Runs come by start, then period, counted in words from 0. A word goes if any run
    holds it after that run's first period; the words that stay are joined by a space.
    """
    if least < 5:
        raise ValueError("runs must have at least 5 words")

    def collapsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = np.cumsum(batch["text"].map(len).to_numpy(np.int64)) // LETTERS_PER_PART
            for _, rows in batch.groupby(part, sort=False):
                runs, texts = zip(*collapse_part(rows["text"].tolist(), least))
                found = [[dict(start=start, length=length, period=period) for start, length, period in x] for x in runs]
                yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "runs": found, "collapsed": texts})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInPandas(collapsed, f"doc_id {dict(rows.dtypes)['doc_id']}, runs {FOUND}, collapsed string")


def run_report(docs: DataFrame, least: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its number of runs, its longest run and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest
    period. Without a run, start, length, period and exponent_milli (1000 times
    length by period, rounded down) are null.
    """
    found = collapse_runs(docs, least, id_col, text_col)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    written = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(written, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
