"""Token alignment against whole-text encoding and sets of token ends."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from streamstats.llm import alignment
from streamstats.llm.bpe import BYTE_LETTERS

ODD = [
    None, "", " ", "  ", "a ", " a", "\n", "a\nb \n c  \t d", "a\n\n  b \n", "<|endoftext|> <s> </s> <unk> <0x0A>", "▁x", "x　y 　z  \xa0 w",
    "😀 ﷽ ﻿ a​b", "a\x1c b\x85 d", " " * 300 + "a", "\0a \0", "ｆｕｌｌ １２ ½ ﬁ", "can't  don't", "a\r\n  b();\r\n\r\n x\r y \r\r z\r", "x" * 5000,
]


def aligned(texts):
    """Per text: A ids, B ids, groups and links; None without tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = {chr(v): k for k, v in BYTE_LETTERS.items()}
    for text in texts:
        if not text:
            yield None
            continue
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        bytes_a = [bytes(letters.get(c, ord(c) & 255) for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            yield None
            continue
        ends_a = {end: i + 1 for i, end in enumerate(accumulate(map(len, bytes_a)))}
        ends_b = {end: i + 1 for i, end in enumerate(accumulate(map(len, bytes_b)))}
        cuts = [(0, 0)] + [(ends_a[end], ends_b[end]) for end in sorted(ends_a.keys() & ends_b.keys())]
        groups = [f"{','.join(map(str, ids_a[i:k]))}|{','.join(map(str, ids_b[j:m]))}" for (i, j), (k, m) in zip(cuts, cuts[1:])]
        yield ids_a, ids_b, groups, [(ids_a[i - 1], ids_b[j - 1]) for i, j in cuts[1:]]


def test_groups_links_and_counts(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdeéñ .,'", k=rng.randint(2, 9))) for _ in range(200)]
    texts = ODD + [" ".join(rng.choices(words, k=n)) for n in (3, 50, 400, 6_000)] * 2
    rows = [(i % 25 if i % 7 else None, t, f"row {i}") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, part string").repartition(3)
    expected = list(aligned(texts))
    times = Counter(link for x in expected if x for link in x[3])
    best = Counter()
    for (_, b), n in times.items():
        best[b] = max(best[b], n)
    wanted = Counter()
    for (doc_id, *_), x in zip(rows, expected):
        if x is None:
            wanted[doc_id, 0, 0, 0, 0, 0, 0, ""] += 1
            continue
        ids_a, ids_b, groups, links = x
        n_best = sum(times[link] == best[link[1]] for link in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        wanted[doc_id, len(ids_a), len(ids_b), len(groups), len(links), n_best, sum(times[link] for link in links), digest] += 1
    assert Counter(tuple(r) for r in alignment.align_tokens(docs).collect()) == wanted
    assert alignment.align_tokens(docs.limit(0)).count() == 0
    assert alignment.align_tokens(docs.where("text is null")).first().groups_sha256 == ""
