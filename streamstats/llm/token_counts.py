"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections on their own would count other tokens than a model sees. So
the whole document is encoded once, each token's span in the text is known from
the lengths of the tokens before it, and spans are joined to the sections'
intervals by binary search.

A token that crosses a boundary is given whole to one section, by rule:
``start`` gives it to the section its first byte is in, ``most`` to the section
that holds most of its bytes (the earlier one if equal). Counts therefore add up
to the document's tokens.

Defined results: a null or empty text has no sections and no tokens; an empty
section has no tokens. Extra columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamstats.llm.bpe import read_definition
from streamstats.llm.byte_tokens import ByteTokenizer

RULES = ("start", "most")


def attribute_tokens(token_ends: np.ndarray, section_ends: np.ndarray, rule: str = "start") -> np.ndarray:
    """Tokens of each section; both arguments are ascending end positions in bytes."""
    starts = np.r_[0, token_ends[:-1]]
    owner = np.searchsorted(section_ends, starts, side="right")
    if rule == "most":
        last = np.searchsorted(section_ends, token_ends, side="left")
        for i in np.flatnonzero(last > owner):
            cuts = np.r_[starts[i], section_ends[owner[i] : last[i]], token_ends[i]]
            owner[i] += int(np.diff(cuts).argmax())
    return np.bincount(owner, minlength=len(section_ends))


def line_ends(text: str) -> np.ndarray:
    """Where each line ends, in bytes; a line keeps its line break."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    ends = np.flatnonzero(data == 10) + 1
    return ends if len(ends) and ends[-1] == len(data) or not len(data) else np.r_[ends, len(data)]


def section_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    rule: str = "start",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return doc_id, n_tokens, n_sections and the tokens of every section (line) in order.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    definition = read_definition(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = ByteTokenizer(definition)
        for batch in batches:
            found = [
                attribute_tokens(np.cumsum(tokenizer.sizes[tokenizer.encode(text)]), line_ends(text), rule) if text else np.zeros(0, np.int64)
                for text in batch["text"]
            ]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": [int(x.sum()) for x in found],
                    "n_sections": [len(x) for x in found],
                    "section_tokens": found,
                }
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInPandas(counted, f"doc_id {kind}, n_tokens bigint, n_sections int, section_tokens array<bigint>")
