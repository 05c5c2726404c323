"""Corpus operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamstats.llm import bpe, components, exact_dedup, html_text, language, packing, quality, repeats, simhash, suffix_array, token_counts, topk

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, digest string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, shared passages, nulls, blanks and a long one."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéñ", k=rng.randint(2, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = text(40), text(120)
    texts = [base, base, base.replace(" ", "\n", 3), base + " end", None, "", " \t", "ß", "aa" * 200, text(20_000)]
    texts += [text(rng.randint(1, 60)) + " " + passage + " " + text(rng.randint(0, 60)) for _ in range(30)]
    rows = [(i, t, "x" if i % 7 else None, "s" if i % 3 else None, None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_exact_duplicates_and_a_second_batch(spark, docs, scratch_dir):
    index = exact_dedup.DigestIndex(spark, "digests_test", os.path.join(scratch_dir, "index"), buckets=4)
    groups = {}
    for i, t in texts_of(docs).items():
        groups.setdefault("".join(t.split()), []).append((-len(t), i))
    for _ in range(2):  # a batch that is run again changes nothing
        for r in exact_dedup.deduplicate(docs, index).collect():
            group = next(g for g in groups.values() if r.doc_id in [i for _, i in g])
            assert (r.keep_id, r.group_size, r.kept) == (min(group)[1], len(group), r.doc_id == min(group)[1])
    assert index.read().count() == len(groups)


def test_golay_keys_find_every_pair_within_three_bits(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    near = [b ^ np.uint64(sum(1 << int(k) for k in rng.choice(64, n, replace=False))) for b in base for n in (1, 2, 3, 4)]
    prints = np.unique(np.r_[base, np.array(near, np.uint64)])
    df = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints.view(np.int64))], "node bigint, fp bigint")
    expected = {(i, j) for i in range(len(prints)) for j in range(i) if int(prints[i] ^ prints[j]).bit_count() <= 3}
    assert {(r.b, r.a) for r in simhash.near_pairs(df).collect()} == expected


def test_components_of_chains_hubs_and_loops(spark):
    edges = [(i, i + 1) for i in range(50, 90)] + [(7, i) for i in range(100, 130)] + [(3, 3), (129, 200), (200, 7)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert all(found[i] == 50 for i in range(50, 91)) and all(found[i] == 7 for i in (7, 200, *range(100, 130)))


def test_near_duplicates_keep_null_and_empty_texts_together(docs):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert len(rows) == docs.count()
    assert {rows[i].component_id for i in (4, 5, 6)} == {4} and rows[5].fingerprint == "0" * 16
    assert rows[1].component_id == rows[2].component_id == 0


def test_suffix_array_matches_sorting():
    rng = random.Random(0)
    for _ in range(60):
        strings = [bytes(rng.choices(b"ab\x00\xff"[: rng.randint(1, 4)], k=rng.randint(0, 30))) for _ in range(rng.randint(1, 6))]
        letters, _ = suffix_array.joined(strings)
        plain = letters.tolist()
        assert suffix_array.suffix_array(letters, 200).tolist() == sorted(range(len(plain)), key=lambda i: plain[i:])


def test_repeated_windows_go_but_for_the_earliest(docs):
    seen, expected = set(), {}
    for i, text in sorted(texts_of(docs).items()):
        data, gone = text.encode(), set()
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k : k + 100])
        expected[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    found = repeats.with_spans(docs).select("doc_id", repeats.kept_bytes(F.col("text"), F.col("_spans")).alias("kept"))
    assert {r.doc_id: bytes(r.kept) for r in found.collect()} == expected


def test_byte_pair_ids_equal_the_library(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = {r.doc_id: r for r in bpe.round_trip(docs).collect()}
    for i, text in texts_of(docs).items():
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert found[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_packing_is_gapless_and_token_counts_add_up(docs):
    counts = {r.doc_id: r for r in token_counts.section_tokens(docs, rule="most").collect()}
    pieces = packing.pack(docs, capacity=256).toPandas().sort_values(["sequence_id", "offset"])
    ends = pieces.groupby("sequence_id")["length"].cumsum()
    assert (ends - pieces["length"] == pieces["offset"]).all() and ends.max() <= 256
    assert pieces.groupby("doc_id")["length"].sum().to_dict() == {i: r.n_tokens + 1 for i, r in counts.items()}
    assert all(sum(r.section_tokens) == r.n_tokens for r in counts.values())
    assert pieces["sequence_id"].nunique() <= 1.05 * pieces["length"].sum() / 256 + 2


def test_top_k_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.integers(-2, 3, 40).astype(float).tolist()) for i in range(300)]
    odd = [(900, None), (901, []), (902, [1.0, None]), (903, [float("nan")] * 40), (904, [1.0, 2.0])]
    df = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<double>")
    found = topk.nearest(df, F.col("vec_id") % 100 == 0, k=10).toPandas()
    table = np.array([v for _, v in vectors]) * 1024
    for query in (0, 100, 200):
        scores = table @ table[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:10]
        assert found[found.query_id == query].sort_values("rank").vec_id.tolist() == best
    assert set(found.query_id) == {0, 100, 200}


def test_rows_with_the_same_id_or_none_are_told_apart(spark, scratch_dir):
    rng = random.Random(5)
    text = lambda: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(60))
    shared, own = text(), [text() for _ in range(4)]
    twice = spark.createDataFrame([(1, own[0]), (1, own[0]), (1, own[1]), (None, own[2]), (None, own[2]), (None, own[3])], "doc_id bigint, text string").selectExpr("*", "'clash' AS _row", "'clash' AS _stay")
    expected = sorted(own)
    index = exact_dedup.DigestIndex(spark, "digests_twice", os.path.join(scratch_dir, "twice"), buckets=2)
    for _ in range(2):  # a batch that is run again changes nothing
        assert sorted(r.text for r in exact_dedup.kept_documents(twice, index).collect()) == expected
        assert sum(r.kept for r in exact_dedup.deduplicate(twice, index).collect()) == 4
    assert sorted(r.text for r in simhash.one_per_component(twice).collect()) == expected

    quoting = spark.createDataFrame([(i, shared + t) for i, t in zip((7, 7, None, None), own)], "doc_id bigint, text string").withColumn("_row", F.lit("clash"))
    kept = [bytes(r.kept).decode() for r in repeats.with_spans(quoting).select(repeats.kept_bytes(F.col("text"), F.col("_spans")).alias("kept")).collect()]
    assert sum(k.startswith(shared) for k in kept) == 1 and sorted(k.removeprefix(shared) for k in kept) == expected


def test_a_good_document_without_id_keeps_no_other(spark):
    good, bad = "plain useful words about the river and the town", "spam spam buy now cheap pills"  # made up for the test
    docs = [(i, good if i % 2 else bad) for i in range(200)] + [(None, good), (None, bad), (3, bad)]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("site", F.lit("s")).withColumn("_row", F.lit("clash"))
    labels = spark.range(200).select(F.col("id").alias("doc_id"), (F.col("id") % 2 == 1).alias("good"))
    kept = quality.good_documents(docs, labels, F.col("site"), F.col("site")).collect()
    assert {r.text for r in kept} == {good} and len(kept) == 101


def test_page_text_without_its_surroundings():
    page = """<html><body><header>Site</header><nav><a href=x>Menu</a></nav><div class="cookie-notice">We use cookies</div>
    <article><header><h1>A &amp; B</h1></header><p>First <b>bold</b>&nbsp;part<br>of a longer paragraph of text.<p>Short.
    <div class="ad">Buy</div><form>Name</form></article><section id="comments"><p>Nice!</p></section><footer>(c)</footer>"""  # made up for the test
    assert html_text.main_text(page) == "A & B\nFirst bold part of a longer paragraph of text.\nShort."
    assert html_text.main_text(None) == html_text.main_text("<p>") == ""


LONG = "A long paragraph of plain words that goes on for a good while before it comes to its end."  # made up for the tests


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="elementor-widget widget"><article class="no-sidebar"><h2 id="related-work">Kept</h2><p>{LONG}</p></article></div>',
        f'<div class="content-sidebar-wrap"><h2 id="social">Kept</h2><p>{LONG}</p></div><div class="site-footer">(c)</div>',
        f"<body><form><h1>Kept</h1><p>{LONG}</p><select><option>No</select></form></body>",
        f'<main><h1>Kept</h1><div class="widget"><article><p>{LONG}</p></article></div><div id="comments"><article>Nice!</article></div></main>',
    ],
)
def test_page_text_inside_what_looks_like_surroundings(page):
    assert html_text.main_text(page) == f"Kept\n{LONG}"


@pytest.mark.parametrize(
    "page",
    [
        f"<main><h1>Title</h1><article><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></article><p>1 2</p></main>",
        f"<div><h1>Title</h1><section><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></section><table><tr><td>1</td><td>2</td></tr></table></div>",
        f"<article><h1>Title</h1><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></article><article><p>1 2</p></article>",
    ],
)
def test_page_text_keeps_short_parts(page):
    assert html_text.main_text(page) == "\n".join(["Title", LONG, LONG, LONG, "1 2"])


def test_page_text_after_skipped_elements_without_end_tags():
    page = f"""<article><p class="notice">No<p>{LONG}<p>{LONG}<ul><li class="share">No<li>One<li>Two</ul>
    <dl><dt class="ad">No<dd>Three</dl><table><tr class="ad"><td>No<tr><td class="ad">No<td>Four</table></article>"""
    assert html_text.main_text(page) == "\n".join([LONG, LONG, "One", "Two", "Three", "Four"])


def test_language_of_held_out_texts(spark, medium_dir):
    docs = spark.read.parquet(os.path.join(medium_dir, "documents.parquet"))
    found = language.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang_pred <> 'und'")
    right, n = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.95 * n


def test_a_rare_language_in_its_own_script():
    rng = random.Random(4)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(30))
    common = {"a": "abcdefg", "b": "efghijk", "c": "ijklmno", "d": "mnopqrs"}
    rows = [(text(letters), name) for _ in range(300) for name, letters in common.items()]
    for at in range(5):  # between the places of 200 evenly spread rows
        rows.insert(3 + 240 * at, (text("αβγδεζη"), "rare"))
    model = language.fit(*map(list, zip(*rows)))
    assert model.predict([text("αβγδεζη") for _ in range(20)])[0] == ["rare"] * 20
    assert model.predict([text(letters) for letters in common.values()])[0] == list(common)


def test_quality_keeps_good_documents(spark, medium_dir):
    docs, labels = (spark.read.parquet(os.path.join(medium_dir, f"{t}.parquet")) for t in ("documents", "labels"))
    labels = labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    fit, held = labels.where("doc_id % 4 <> 0"), labels.where("doc_id % 4 = 0")
    found = quality.score_quality(docs, fit, F.col("source"), F.col("lang")).join(held, "doc_id")
    shares = {r.good: r.kept for r in found.groupBy("good").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[True] >= 0.95 and shares[False] <= 0.6


def test_empty_tables(spark, docs, scratch_dir):
    none = docs.limit(0)
    index = exact_dedup.DigestIndex(spark, "digests_none", os.path.join(scratch_dir, "none"), buckets=2)
    labels = spark.createDataFrame([], "doc_id bigint, good boolean")
    results = [
        exact_dedup.deduplicate(none, index), simhash.near_duplicates(none), repeats.with_spans(none), bpe.round_trip(none),
        packing.pack(none), token_counts.section_tokens(none), language.identify_languages(none),
        quality.score_quality(none, labels, F.col("source"), F.col("lang")),
        topk.nearest(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), F.col("vec_id") % 100 == 0),
        html_text.extract_text(spark.createDataFrame([], "page_id bigint, url string, html string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
