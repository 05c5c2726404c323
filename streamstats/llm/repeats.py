"""Removal of long byte strings that occur earlier in the corpus, by suffix arrays.

A byte goes if some window of ``width`` bytes around it also starts earlier: in
a document with a smaller id, or before it in the same one. Windows are judged
on the input.

One suffix array over a whole corpus fits no machine, so equal windows are first
brought into the same shard. Every window is filed under its *anchor*, the
40-byte string inside it with the smallest hash; equal windows have the same
anchor at the same place. Neighbouring windows mostly share an anchor, so only
one row per run of windows moves, without its text.

1. Runs that are equal as a whole are settled by their hashes: all but the
   earliest go. What remains open are different runs around one anchor.
2. The texts of these runs are cut out and sorted in shards: a suffix array by
   induced sorting and its permuted common prefixes show which windows are
   equal, and all but the earliest go.

An anchor of a passage that very many documents quote would put all their runs
into one shard. Such anchors are looked for in a sample, and their windows are
filed one by one, each under its own hash. The sample only decides how windows
are filed; results are the same with any.

Defined results: a null text counts as empty; texts shorter than a window stay
whole; documents without an id come after all others, and rows with the same id
follow each other in any fixed order. Extra columns pass through.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamstats.llm.staging import staged, with_row_keys
from streamstats.llm.suffix_array import joined, permuted_common_prefixes, suffix_array

ANCHOR = 40
SLICE = 1 << 17  # bytes whose windows are hashed at a time; positions take 20 bits
PLACE = np.uint64((1 << 20) - 1)
BYTES_PER_PART = 16 << 20  # texts whose runs a task holds at a time
BYTES_PER_SHARD = 16 << 20
OPEN_BYTES_PER_SHARD = 1 << 19
SAMPLED_DOCUMENTS = 4000
ANCHOR_RANGES = 16  # a shard is settled in this many parts, to hold less at a time
LAST_ID = 2**63 - 1
BASE = np.uint64(6364136223846793005)
# Two independent values for each byte: anchors are hashed with one, runs with the other.
BYTE_VALUES, RUN_VALUES = np.random.default_rng(7).integers(1, 2**63, (2, 256), dtype=np.uint64)

# A run of windows: its anchor's hash, its own hash, and where it lies: the id and
# the key of its row, and its first and last window in the row's text.
RUN = np.dtype([("anchor", "<u8"), ("run", "<u8"), ("doc", "<i8"), ("row", "<i8"), ("first", "<i4"), ("last", "<i4")])


def _mixed(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Polynomial hash of every window, from windows of doubling width."""
    n = len(values) - width + 1
    found, at = np.zeros(n, np.uint64), 0
    part, size, power = values, 1, BASE
    with np.errstate(over="ignore"):
        while width >> (size.bit_length() - 1):
            if width & size:
                found = found * power + part[at : at + n]
                at += size
            if width >= 2 * size:
                part = part[:-size] * power + part[size:]
            size, power = 2 * size, power * power
    return found


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every window of ``width`` values."""
    n, size = len(values) - width + 1, 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size : width - size + n])


def _slices(docs: Iterator[tuple[int, int, bytes]], width: int) -> Iterator[list[tuple[int, int, int, bytes]]]:
    """Group texts, long ones in overlapping parts, into slices of bounded size: (id, row, start, part)."""
    group, size = [], 0
    for doc, row, text in docs:
        for at in range(0, len(text) - width + 1, SLICE // 2):
            part = text[at : at + SLICE // 2 + width - 1]
            if size + len(part) > SLICE:
                yield group
                group, size = [], 0
            group.append((doc, row, at, part))
            size += len(part)
    if group:
        yield group


def anchored_runs(docs: Iterator[tuple[int, int, bytes]], width: int, crowded: np.ndarray) -> np.ndarray:
    """The runs of all windows of some texts; windows of crowded anchors are runs of their own."""
    found = [np.empty(0, RUN)]
    for group in _slices(docs, width):
        sizes = np.array([len(part) for *_, part in group])
        bases = np.cumsum(sizes) - sizes
        letters = np.frombuffer(b"".join(part for *_, part in group), np.uint8)
        windows, values = window_hashes(RUN_VALUES[letters], width), BYTE_VALUES[letters]
        anchors = _mixed(window_hashes(values, ANCHOR))
        place = (_smallest(anchors & ~PLACE | np.arange(len(anchors), dtype=np.uint64), width - ANCHOR + 1) & PLACE).astype(np.int64)
        # No window reaches into the next text.
        start = np.arange(len(windows))
        text = np.repeat(np.arange(len(group)), sizes)[: len(windows)]
        inside = start + width <= (bases + sizes)[text]
        start, text, place = start[inside], text[inside], place[inside]
        anchor = anchors[place]
        opens = np.r_[True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])]
        if len(crowded):
            alone = crowded[np.minimum(np.searchsorted(crowded, anchor), len(crowded) - 1)] == anchor
            anchor = np.where(alone, _mixed(window_hashes(values, width)[start]), anchor)
            opens |= alone
        first = np.flatnonzero(opens)
        last = np.r_[first[1:], len(start)] - 1
        runs = np.empty(len(first), RUN)
        runs["anchor"] = anchor[first]
        with np.errstate(over="ignore"):
            shape = ((place - start)[first] << 20 | last - first).astype(np.uint64)
            runs["run"] = _mixed(_mixed(windows[start[first]]) * np.uint64(3) + _mixed(windows[start[last]] + np.uint64(7)) + shape)
        doc, row, offset = np.array([places for *places, _ in group], np.int64).T
        offset = offset - bases
        runs["doc"], runs["row"] = doc[text[first]], row[text[first]]
        runs["first"] = start[first] + offset[text[first]]
        runs["last"] = start[last] + offset[text[first]]
        found.append(runs)
    return np.concatenate(found)


def _settled(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest of each set of equal runs, sorted by anchor; and the others, which go."""
    runs = runs[np.lexsort((runs["first"], runs["row"], runs["doc"], runs["run"], runs["anchor"]))]
    new = np.r_[True, (runs["anchor"][1:] != runs["anchor"][:-1]) | (runs["run"][1:] != runs["run"][:-1])][: len(runs)]
    earliest = runs[np.maximum.accumulate(np.where(new, np.arange(len(runs)), 0))]
    later = (runs["row"] != earliest["row"]) | (runs["first"] != earliest["first"])
    return runs[new], runs[later]


def _united(runs: np.ndarray) -> np.ndarray:
    """Runs that go, with neighbouring ones of a row as one."""
    runs = runs[np.lexsort((runs["first"], runs["row"]))]
    new = np.r_[True, (runs["row"][1:] != runs["row"][:-1]) | (runs["first"][1:] > runs["last"][:-1] + 1)][: len(runs)]
    united = runs[new]
    if len(runs):
        united["last"] = np.maximum.reduceat(runs["last"], np.flatnonzero(new))
    return united


def _packed(runs: np.ndarray) -> bytes:
    """Runs in document order, as hashes and compressed differences of places."""
    places = np.stack([np.diff(runs[x].astype(np.int64), prepend=0) for x in ("doc", "row", "first")] + [runs["last"] - runs["first"]])
    return runs["anchor"].tobytes() + runs["run"].tobytes() + zlib.compress(places.astype("<i8").tobytes(), 1)


def _unpacked(data: bytes, runs: np.ndarray) -> None:
    """Put what ``_packed`` made into ``runs``."""
    n = len(runs)
    runs["anchor"], runs["run"] = np.frombuffer(data, "<u8", 2 * n).reshape(2, n)
    doc, row, first, span = np.frombuffer(zlib.decompress(memoryview(data)[16 * n :]), "<i8").reshape(4, n)
    runs["doc"], runs["row"], runs["first"] = np.cumsum(doc), np.cumsum(row), np.cumsum(first)
    runs["last"] = runs["first"] + span


def _spans(runs: np.ndarray, is_open: bool) -> pd.DataFrame:
    return pd.DataFrame({"row": runs["row"], "doc": runs["doc"], "first": runs["first"], "last": runs["last"], "anchor": runs["anchor"].view(np.int64), "is_open": is_open})


SPANS = "row bigint, doc bigint, first int, last int, anchor bigint, is_open boolean"


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[Iterator[tuple[int, int, bytes]]]:
    """(id, place, text) of each batch in parts of bounded size."""
    for batch in batches:
        part = np.cumsum(batch["text"].map(len).to_numpy(np.int64)) // BYTES_PER_PART
        for _, docs in batch.groupby(part, sort=False):
            yield zip(docs["doc"], docs["row"], map(bytes, docs["text"]))


def crowded_anchors(rows: DataFrame, n_docs: int, width: int) -> np.ndarray:
    """Anchors with different runs in at least one in 200 of some sampled documents."""
    every = max(1, n_docs // SAMPLED_DOCUMENTS)
    least = max(10, min(n_docs, SAMPLED_DOCUMENTS) // 200)

    def runs_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in _texts(batches):
            runs = anchored_runs(docs, width, np.empty(0, np.uint64))
            yield pd.DataFrame({"anchor": runs["anchor"].view(np.int64), "run": runs["run"].view(np.int64)}).drop_duplicates()

    sample = rows.filter(F.pmod(F.xxhash64("row"), F.lit(every)) == 0)
    counts = sample.mapInPandas(runs_of, "anchor bigint, run bigint").distinct().groupBy("anchor").count()
    found = counts.filter(F.col("count") >= least).select("anchor").toPandas()["anchor"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def equal_windows(texts: list[bytes], docs: np.ndarray, rows: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, offset) of every window that also occurs earlier, by document, row and place."""
    letters, starts = joined(texts)
    order = suffix_array(letters, max(map(len, texts)))
    common = permuted_common_prefixes(letters, order, width)
    group = np.cumsum(common[order] < width)
    shared = np.bincount(group)[group] > 1
    order, group = order[shared], group[shared]
    number = np.searchsorted(starts, order, side="right") - 1
    offset = order - starts[number]
    row, place = rows[number], firsts[number] + offset
    by_group = np.lexsort((place, row, docs[number], group))
    new = np.r_[True, np.diff(group[by_group]) != 0][: len(group)]
    earliest = by_group[np.maximum.accumulate(np.where(new, np.arange(len(group)), 0))]
    later = by_group[(row[by_group] != row[earliest]) | (place[by_group] != place[earliest])]
    return number[later], offset[later]


def repeated_spans(docs: DataFrame, key_col: str, width: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return row and spans (array of start, end in bytes) for documents with repeats.

    ``key_col`` holds a key of every row. Spans are in order and do not touch.
    """
    if width <= ANCHOR:
        raise ValueError(f"windows must be longer than {ANCHOR} bytes")
    rows = docs.filter(F.octet_length(text_col) >= width).select(
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(LAST_ID)).alias("doc"), F.col(key_col).alias("row"), F.col(text_col).cast("binary").alias("text")
    )
    n_docs, n_bytes = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    crowded = crowded_anchors(rows, n_docs, width)
    tasks = docs.sparkSession.sparkContext.defaultParallelism
    shards = max(4 * tasks, n_bytes // BYTES_PER_SHARD)

    def filed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in _texts(batches):
            runs, gone = _settled(anchored_runs(texts, width, crowded))
            gone = _united(gone)
            gone["anchor"] = _mixed(gone["row"].astype(np.uint64))  # needed no more; deals them out by row
            for kind, part in (("filed", runs), ("gone", gone)):
                shard = (part["anchor"] % np.uint64(shards)).astype(np.int64)
                part = part[np.lexsort((part["first"], part["row"], part["doc"], shard))]
                cuts = np.r_[0, np.cumsum(np.bincount(shard, minlength=shards))]
                full = np.flatnonzero(np.diff(cuts))
                data = [_packed(part[cuts[i] : cuts[i + 1]]) for i in full]
                yield pd.DataFrame({"shard": full, "kind": kind, "n": np.diff(cuts)[full], "data": data})

    def settle(shard: pd.DataFrame) -> pd.DataFrame:
        is_gone = (shard["kind"] == "gone").to_numpy()
        held = {}
        for gone in (False, True):
            part = shard[is_gone == gone]
            ends = np.cumsum(part["n"].to_numpy(np.int64))
            held[gone] = np.empty(ends[-1] if len(ends) else 0, RUN)
            for n, end, data in zip(part["n"], ends, part["data"]):
                _unpacked(bytes(data), held[gone][end - n : end])
        of_range = (held[False]["anchor"] // np.uint64(shards) % np.uint64(ANCHOR_RANGES)).astype(np.int8)
        found = [_spans(_united(held.pop(True)), False)]
        for i in range(ANCHOR_RANGES):
            runs, gone = _settled(held[False][of_range == i])
            same = runs["anchor"][1:] == runs["anchor"][:-1]
            is_open = np.r_[False, same] | np.r_[same, False] if len(runs) else np.zeros(0, bool)
            found += [_spans(_united(gone), False), _spans(runs[is_open], True)]
        return pd.concat(found)

    spans = staged(
        rows.mapInPandas(filed, "shard bigint, kind string, n bigint, data binary").groupBy("shard").applyInPandas(settle, SPANS),
        "repeat-runs",
    )

    n_open = spans.filter("is_open").agg(F.coalesce(F.sum(F.col("last") - F.col("first") + width), F.lit(0))).first()[0]
    open_shards = max(4 * tasks, n_open // OPEN_BYTES_PER_SHARD)

    @F.pandas_udf("binary")
    def compressed(texts: pd.Series) -> pd.Series:
        pack = zstandard.ZstdCompressor(level=1).compress
        return texts.map(lambda text: pack(bytes(text)))

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            found = []
            for doc, row, packed, runs in zip(batch["doc"], batch["row"], batch["text"], batch["runs"]):
                text = unpack(bytes(packed))
                found += [(row, run["first"], run["anchor"], doc, text[run["first"] : run["last"] + width]) for run in runs]
            yield pd.DataFrame(found, columns=["row", "first", "anchor", "doc", "text"])

    def sort_shard(shard: pd.DataFrame) -> pd.DataFrame:
        rows, firsts = shard["row"].to_numpy(np.int64), shard["first"].to_numpy(np.int64)
        number, offset = equal_windows([bytes(t) for t in shard["text"]], shard["doc"].to_numpy(np.int64), rows, firsts, width)
        order = np.lexsort((offset, number))
        number, offset = number[order], offset[order]
        opens = np.flatnonzero(np.r_[True, (np.diff(number) != 0) | (np.diff(offset) != 1)][: len(number)])
        ends = np.r_[opens[1:], len(number)] - 1 if len(opens) else opens
        first = firsts[number[opens]]
        return pd.DataFrame({"row": rows[number[opens]], "first": first + offset[opens], "last": first + offset[ends]})

    of_row = spans.filter("is_open").groupBy("row").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("runs"))
    open_runs = (
        rows.select("doc", "row", compressed("text").alias("text"))
        .join(of_row, "row")
        .mapInPandas(cut_out, "row bigint, first int, anchor bigint, doc bigint, text binary")
        .withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(open_shards)))
    )
    equal = open_runs.groupBy("shard").applyInPandas(sort_shard, "row bigint, first int, last int")
    return _merged(spans.filter("not is_open").select("row", "first", "last").union(equal), width)


def _merged(runs: DataFrame, width: int) -> DataFrame:
    """Unite the bytes of each document's windows into spans."""
    span = "struct<start:bigint,end:bigint>"
    step = F.expr(
        f"""aggregate(array_sort(collect_list(struct(bigint(first) AS first, last + {width}L AS end))), CAST(array() AS array<{span}>),
        (done, x) -> CASE WHEN size(done) > 0 AND x.first <= element_at(done, -1).end
          THEN concat(slice(done, 1, size(done) - 1),
            array(named_struct('start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, x.end))))
          ELSE concat(done, array(named_struct('start', x.first, 'end', x.end))) END)"""
    )
    return runs.groupBy("row").agg(step.alias("spans"))


def _kept(text: str | None, spans) -> bytes:
    data, at, parts = (text or "").encode(), 0, []
    for span in spans if spans is not None else ():
        parts.append(data[at : span["start"]])
        at = span["end"]
    return b"".join([*parts, data[at:]])


def with_spans(docs: DataFrame, width: int = 100, id_col: str = "doc_id", text_col: str = "text", spans_col: str = "_spans") -> DataFrame:
    """``docs`` with a column ``spans_col`` of repeated bytes, null where there are none."""
    keyed, key = with_row_keys(docs)
    spans = repeated_spans(keyed, key, width, id_col, text_col).select(F.col("row").alias(key), F.col("spans").alias(spans_col))
    return keyed.join(spans, key, "left").drop(key)


def kept_bytes(text: Column, spans: Column) -> Column:
    """The UTF-8 bytes of ``text`` outside ``spans``."""

    @F.pandas_udf("binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_kept(t, s) for t, s in zip(texts, spans)], dtype=object)

    return cut(text, spans)


def kept_text(text: Column, spans: Column) -> Column:
    """``text`` without ``spans``; characters that a span cuts in two go as well."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_kept(t, s).decode("utf-8", "ignore") for t, s in zip(texts, spans)], dtype=object)

    return cut(text, spans)
