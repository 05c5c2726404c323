"""Fuzzy search for short license notices.

A notice may be written with small errors: a missing letter, another spelling,
a word more. A notice that is allowed ``k`` edits is split into ``k + 1`` parts,
one of which every such writing must hold unchanged. These seeds are searched for
in one pass over a text; around each hit, the regex library's bounded-error
matching verifies the edits and gives the span.

Texts are compared as words: A-Z in lower case, all other ASCII characters but
digits as separators. A notice's telling words must stand unchanged, so the name
of one license is never a misspelling of another.

Defined results: a null text counts as empty and holds nothing. Rows with the
same id or none are rows of their own; extra columns are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS_PER_EDIT = 10
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
SEPARATED = {i: " " for i in range(128) if not WORD.match(chr(i))} | {i: i + 32 for i in range(65, 91)}
WINDOWS_REMEMBERED = 50_000


@dataclass(frozen=True)
class Notice:
    """Words that announce a license; ``telling`` ones must be there unchanged."""

    text: str
    label: str
    telling: str

    @property
    def edits(self) -> int:
        return len(self.text) // LETTERS_PER_EDIT

    def seeds(self) -> Iterator[tuple[int, str]]:
        """``edits + 1`` parts of about the same length, with their places."""
        cuts = [len(self.text) * i // (self.edits + 1) for i in range(self.edits + 2)]
        return ((start, self.text[start:end]) for start, end in zip(cuts, cuts[1:]))


# The notices whose exact places are counted.
BASE_NOTICES = (
    Notice("under the mit license", "mit", "mit"),
    Notice("apache license version 2", "apache-2", "apache 2"),
    Notice("cc by nc", "cc-by-nc", "cc by nc"),
)
NOTICES = (
    *BASE_NOTICES,
    Notice("creative commons attribution noncommercial", "cc-by-nc", "creative commons"),
    Notice("gnu general public license", "gpl", "gnu general"),
    Notice("gnu lesser general public license", "lgpl", "gnu lesser"),
    Notice("gnu affero general public license", "agpl", "gnu affero"),
    Notice("mozilla public license", "mpl", "mozilla"),
    Notice("redistribution and use in source and binary forms", "bsd", "source binary"),
)

FOUND = "array<struct<notice:string,label:string,first_word:bigint,start:bigint,end:bigint,edits:int,similarity:double>>"


class NoticeFinder:
    """Finds notices in texts, one after the other."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        seeds: dict[str, list[tuple[int, int]]] = {}
        for number, notice in enumerate(notices):
            for start, seed in notice.seeds():
                seeds.setdefault(seed, []).append((number, start))
        self.notices = notices
        self.seeds = ahocorasick.Automaton()
        for seed, places in seeds.items():
            self.seeds.add_word(seed, (len(seed), places))
        self.seeds.make_automaton()
        patterns = [regex.compile(f"(?b)(?<= )(?:{regex.escape(n.text, literal_spaces=True)}){{e<={n.edits}}}(?= )") for n in notices]

        @lru_cache(WINDOWS_REMEMBERED)
        def verified(number: int, window: str) -> tuple[int, int, int] | None:
            match = patterns[number].search(window)
            if match and set(notices[number].telling.split()) <= set(match[0].split()):
                return match.start(), match.end(), sum(match.fuzzy_counts)
            return None

        self.verified = verified

    def spans(self, words: str) -> list[tuple[int, int, int, int]]:
        """(notice, start, end, edits) in a text of words with one space before, between and after them.

        Every exact place counts. Of the inexact ones that overlap a place of the
        same notice, only the closest stays.
        """
        found = set()
        for last, (size, places) in self.seeds.iter(words):
            for number, offset in places:
                text, edits = self.notices[number].text, self.notices[number].edits
                start = last - size + 1 - offset
                if start > 0 and words.startswith(f" {text} ", start - 1):
                    found.add((number, start, start + len(text), 0))
                elif edits:
                    low = max(start - edits - 1, 0)
                    match = self.verified(number, words[low : start + len(text) + edits + 1])
                    if match:
                        found.add((number, low + match[0], low + match[1], match[2]))
        kept: list[tuple[int, int, int, int]] = []
        last_end = last_edits = last_number = -1
        for span in sorted(found):
            number, start, end, edits = span
            if number == last_number and start < last_end and (edits or last_edits):
                if edits >= last_edits:
                    continue
                kept.pop()
            kept.append(span)
            last_number, last_end, last_edits = number, end, edits
        return kept

    def find(self, text: str) -> tuple[int, list[dict]]:
        """The number of words, and the notices with their places in the text."""
        words = list(filter(None, text.translate(SEPARATED).split(" ")))
        joined = f" {' '.join(words)} "
        spans = self.spans(joined)
        places = [match.span() for match in WORD.finditer(text)] if spans else []
        starts = [0, *accumulate(len(word) + 1 for word in words)] if spans else []  # of words, less the first space
        found = []
        for number, start, end, edits in spans:
            notice = self.notices[number]
            first, last = bisect_left(starts, start - 1), bisect_left(starts, end) - 1
            similarity = 1 - edits / len(notice.text)
            found.append(dict(notice=notice.text, label=notice.label, first_word=first, start=places[first][0], end=places[last][1], edits=edits, similarity=similarity))
        return len(words), found


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return doc_id, n_words and ``notices``: what stands where in each text, and with how many edits.

    ``first_word`` counts words from 0; ``start`` and ``end`` are characters of the text.
    """

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(notices)
        for batch in batches:
            n_words, found = zip(*map(finder.find, batch["text"]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": n_words, "notices": found})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInPandas(searched, f"doc_id {dict(rows.dtypes)['doc_id']}, n_words bigint, notices {FOUND}")


def notice_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the exact places of the base notices, and the labels of all notices found.

    Returns doc_id, n_words, n_base, first_word and last_word (smallest and
    largest start of an exact base notice, in words from 0), base_labels, labels
    (distinct, sorted, joined by commas), score (similarity of the closest
    notice, 0 without any) and ``notices`` as of ``find_notices``.
    """
    exact = F.filter("notices", lambda x: (x["edits"] == 0) & x["notice"].isin([n.text for n in BASE_NOTICES]))
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")
    places = F.transform("_base", lambda x: x["first_word"])
    return find_notices(docs, NOTICES, id_col, text_col).withColumn("_base", exact).select(
        "doc_id",
        "n_words",
        F.size("_base").cast("bigint").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        labels("_base").alias("base_labels"),
        labels("notices").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda x: x["similarity"])), F.lit(0.0)).alias("score"),
        "notices",
    )
