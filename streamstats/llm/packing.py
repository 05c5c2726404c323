"""Packing documents into training sequences by linear grouping and best fit.

Pieces are at most as long as a sequence, so however many there are, their
lengths form a histogram of at most ``capacity`` rows. The packing is planned on
that histogram:

1. Large lengths are put into groups of equal cardinality and rounded up to the
   largest of their group, which leaves few sizes.
2. For these, numbers of configurations (multisets of sizes that fit a
   sequence) are optimised by column generation, and rounded down.
3. The actual pieces of a group take the places of its rounded size.
4. What is left, and all small pieces, go where they fit best, longest first.

Of plans with coarser and finer groups, the one with the fewest sequences is kept.

The plan says for every length which ranks go to which sequences. Pieces are
ranked within their length by a two-level count, so no task holds a length.

Defined results: a null or empty text is one piece of just the end token; rows
repeated under one id are packed like other rows; an empty table gives an empty
result. Extra columns are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamstats.llm.bpe import read_definition
from streamstats.llm.byte_tokens import ByteTokenizer
from streamstats.llm.staging import staged

LARGE_OVER = (2, 3)  # pieces over a half, or over a third, of a sequence are large
GROUPS = (64, 400)
END_TOKEN = 0
ROWS_PER_RANK_GROUP = 4096


@dataclass
class _Plan:
    """Sequences as runs of equal content, and where each length's next pieces go."""

    capacity: int
    sequences: int = 0
    room: dict[int, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))
    ranked: dict[int, int] = field(default_factory=lambda: defaultdict(int))
    # (length, first rank, first sequence, pieces per sequence, first offset)
    rows: list[tuple[int, int, int, int, int]] = field(default_factory=list)

    def open(self, n: int) -> tuple[int, int]:
        self.sequences += n
        return self.sequences - n, n

    def place(self, length: int, run: tuple[int, int], each: int, offset: int) -> None:
        """Put ``each`` pieces of ``length`` into every sequence of ``run``."""
        self.rows.append((length, self.ranked[length], run[0], each, offset))
        self.ranked[length] += each * run[1]

    def best_fit(self, length: int, n: int) -> None:
        """Put ``n`` pieces of one length into the fullest sequences that hold them."""
        while n:
            left = min((r for r, runs in self.room.items() if r >= length and runs), default=self.capacity)
            each = min(left // length, n)
            if self.room[left]:
                first, size = self.room[left].pop()
            else:
                first, size = self.open(n // each)
            use = min(size, n // each)
            if use < size:
                self.room[left].append((first + use, size - use))
            self.place(length, (first, use), each, self.capacity - left)
            self.room[left - each * length].append((first, use))
            n -= each * use


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Few-size packing: patterns (sizes x patterns) and how often to use each, not rounded.

    Sizes ascend and are over a third of the capacity, so a sequence holds one or
    two. Solves the linear relaxation by column generation: the best new pattern
    is a size with the dearest one that fits beside it, at the current prices.
    """
    k = len(sizes)
    fitting = np.searchsorted(sizes, capacity - sizes, side="right")  # so many sizes fit beside each
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.linalg.inv(basis)
    # Groups are equally large; slightly unequal demands keep the steps from standing still.
    amount = inverse @ (demand + np.random.default_rng(0).random(k) / 100)
    for _ in range(40 * k):
        price = inverse.sum(0)
        dearest = np.maximum.accumulate(np.append(0.0, price))
        value = price + dearest[fitting]
        size = int(value.argmax())
        if value[size] <= 1 + 1e-7:
            break
        pattern = np.zeros(k)
        pattern[size] = 1
        if dearest[fitting[size]] > 0:
            pattern[price[: fitting[size]].argmax()] += 1
        step = inverse @ pattern
        ratio = np.where(step > 1e-9, np.maximum(amount, 0) / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        basis[:, out] = pattern
        amount -= ratio[out] * step
        amount[out] = ratio[out]
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
    return basis.astype(int), np.maximum(np.linalg.solve(basis, demand), 0)


def plan_packing(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> _Plan:
    """Pack a histogram of lengths (ascending, 1 to ``capacity``).

    How fine the groups should be, and from what length on pieces are large,
    depends on the lengths, so several plans are made and the tightest is kept.
    """
    plans = [_grouped_plan(lengths, counts, capacity, over, groups) for over in LARGE_OVER for groups in GROUPS]
    return min(plans, key=lambda plan: plan.sequences)


def _grouped_plan(lengths: np.ndarray, counts: np.ndarray, capacity: int, over: int, groups: int) -> _Plan:
    plan = _Plan(capacity)
    left = dict(zip(lengths.tolist(), counts.tolist()))
    if left.get(capacity):  # full pieces fill a sequence each
        plan.place(capacity, plan.open(left[capacity]), 1, 0)
        left[capacity] = 0
    large = [n for n in sorted(left, reverse=True) if n * over > capacity and left[n]]
    total = sum(left[n] for n in large)
    if total:
        # Equal-cardinality groups: the stock of a group is its lengths with counts, longest first.
        stock: list[list[list[int]]] = []
        per_group, space = -(-total // groups), 0
        for length in large:
            n = left[length]
            while n:
                if not space:
                    stock.append([])
                    space = per_group
                use = min(n, space)
                stock[-1].append([length, use])
                n, space = n - use, space - use
        by_size: dict[int, list[list[int]]] = defaultdict(list)
        for group in reversed(stock):
            by_size[group[0][0]] = group + by_size[group[0][0]]
        sizes = np.array(list(by_size))
        demand = np.array([sum(n for _, n in group) for group in by_size.values()], float)
        patterns, amounts = configurations(sizes, demand, capacity)
        for pattern, amount in zip(patterns.T, amounts):
            used = int(amount + 1e-6)
            places = [int(size) for size, n in zip(sizes, pattern) for _ in range(n)]
            runs = [(*plan.open(used), 0)] if used else []
            for size in places:
                runs = _fill(plan, runs, by_size[size], left)
            for first, n, filled in runs:
                plan.room[capacity - filled].append((first, n))
    for length in sorted(left, reverse=True):
        plan.best_fit(length, left[length])
    return plan


def _fill(plan: _Plan, runs: list[tuple[int, int, int]], group: list[list[int]], left: dict[int, int]) -> list[tuple[int, int, int]]:
    """Give every sequence of ``runs`` (first, number, filled) one actual piece of a group."""
    filled_runs = []
    for first, n, filled in runs:
        while n and group:
            length, stock = group[0]
            use = min(n, stock)
            plan.place(length, (first, use), 1, filled)
            left[length] -= use
            filled_runs.append((first, use, filled + length))
            first, n = first + use, n - use
            group[0][1] -= use
            if not group[0][1]:
                group.pop(0)
        if n:  # rounding asked for a piece more than there is
            filled_runs.append((first, n, filled))
    return filled_runs


def token_pieces(docs: DataFrame, definition: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Encode every text, end it with the end token and cut it if it is longer than a sequence."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = ByteTokenizer(definition)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(tokenizer.encode(text), END_TOKEN).astype("<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start = end
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInPandas(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def _ranked(pieces: DataFrame, n: int) -> DataFrame:
    """Number the pieces of each length from 0, counting groups first and rows within them second."""
    groups = -(-n // ROWS_PER_RANK_GROUP)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    return pieces.withColumn("within", within).join(firsts, ["length", "part"]).withColumn("rank", F.col("first") + F.col("within"))


def pack(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return every piece with its sequence: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    definition = read_definition(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = staged(token_pieces(docs, definition, capacity, id_col, text_col), "token-pieces")
    # At most ``capacity`` rows, whatever the size of the corpus.
    histogram = pieces.groupBy("length").agg(F.count("*").alias("n")).toPandas().sort_values("length")
    plan = plan_packing(histogram["length"].to_numpy(), histogram["n"].to_numpy(), capacity)
    rows = np.array(sorted(plan.rows), np.int64).reshape(-1, 5)

    def seated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts = rows[:, 0] << 44 | rows[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(np.int64), batch.pop("rank").to_numpy(np.int64)
            _, first_rank, first_sequence, each, offset = rows[np.searchsorted(starts, length << 44 | rank, side="right") - 1].T
            turn = rank - first_rank
            yield batch.assign(sequence_id=first_sequence + turn // each, offset=offset + turn % each * length)

    columns = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    ranked = _ranked(pieces, int(histogram["n"].sum()) or 1)
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInPandas(
        seated, f"{columns}, sequence_id bigint, offset bigint"
    )
