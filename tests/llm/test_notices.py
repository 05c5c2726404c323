"""License notices against a plain search and an edit distance."""

from __future__ import annotations

import random

import pytest

from streamstats.llm import notices


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_every_notice_within_its_edits_is_found():
    """Made-up misspellings: letters changed, lost or put in, outside the telling words."""
    rng, finder = random.Random(2), notices.NoticeFinder(notices.NOTICES)
    for _ in range(400):
        notice = rng.choice(notices.NOTICES)
        telling = set(notice.telling.split())
        words = notice.text.split()
        for _ in range(rng.randint(0, notice.edits)):
            i = rng.choice([i for i, w in enumerate(words) if w not in telling] or [0])
            if words[i] in telling:
                break
            at = rng.randrange(len(words[i]))
            words[i] = words[i][:at] + rng.choice(["", "q", "q" + words[i][at]]) + words[i][at + 1 :]
        written = " ".join(filter(None, words))
        edits = edit_distance(written, notice.text)
        found = [x for x in finder.find(f"Some text, {written.title()}! More of it.")[1] if x["notice"] == notice.text]
        assert len(found) == 1 and found[0]["edits"] <= edits <= notice.edits, (notice, written)
        assert edits or (found[0]["first_word"], found[0]["start"], found[0]["end"]) == (2, 11, 11 + len(written))


@pytest.mark.parametrize("text", ["under the bit license", "under the MPL license", "Apache License, Version 1", "CC BY-ND", "thunder the mit licensed", ""])
def test_other_names_are_no_misspellings(text):
    assert notices.NoticeFinder(notices.NOTICES).find(text)[1] == []


def test_report_of_odd_rows(spark):
    twice = "Under the\nMIT License. under the mit license; CC BY-NC"
    rows = [(1, None), (1, ""), (None, twice), (2, twice), (2, "é the Apache licence, version 2.0"), (3, "cc by nc " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS n_words", "'clash' AS notices")
    found = [r[:8] for r in notices.notice_report(docs).collect()]
    assert found[:2] == [(1, 0, 0, None, None, "", "", 0.0)] * 2
    assert found[2] == (None, 11, 3, 0, 8, "cc-by-nc,mit", "cc-by-nc,mit", 1.0)
    assert found[3][1:] == found[2][1:]
    assert found[4] == (2, 7, 0, None, None, "", "apache-2", pytest.approx(1 - 1 / 24))
    assert found[5] == (3, 90_000, 30_000, 0, 89_997, "cc-by-nc", "cc-by-nc", 1.0)
    assert notices.notice_report(docs.limit(0)).count() == 0
