"""Text operators against brute force on small invented rows: nulls, empty and long texts, repeated rows, extra columns."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import time

import numpy as np
import pytest

from graphcrate.llm import (
    benchmark_templates,
    bytepair,
    dart_minhash,
    license_templates,
    page_content,
    quality_rules,
    repeated_passages,
    token_files,
    token_rollups,
    toxicity,
)

DOCS = "doc_id long, text string, score string, words int, lang string, source string"


def table(spark, rows):
    """Rows of (doc_id, text) with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, "en", None) for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bytepair.tokenizer_path()


ODD_TEXTS = [None, "", " ", "a  b", "a   b ", "a\n \nb", "don't I'll we're", "x<|endoftext|>y  <|endoftext|>", "日本語 🙂🙂 é", "1234 56,7 $%", "x" * 3000, "!" * 700 + "'s"]


def library_ids(tokenizer, text):
    from tokenizers import Tokenizer

    return np.array(Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


def test_encoding_equals_the_tokenizers_library(spark, tokenizer):
    rows = list(enumerate(ODD_TEXTS)) + [(None, "null id"), (3, "a  b")]
    got = bytepair.encode_decode(table(spark, rows), tokenizer).collect()
    expected = [(i, hashlib.sha256(library_ids(tokenizer, t)).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows]
    assert collections.Counter((r.doc_id, r.ids_sha256, r.decoded_sha256) for r in got) == collections.Counter(expected)
    assert all(r.lossless for r in got)


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_token_stream_emits_the_same_ids_for_any_block_size(tokenizer, size):
    table = bytepair.load_encoder(tokenizer).table
    rng = random.Random(1)
    texts = ["".join(rng.choices([*"abt 'l\n!1é", "the", "ing", "'ll"], k=80)) for _ in range(40)]
    texts += ["x" + c * 9000 + " end" for c in ("a", "th", " ", "!?")] if size == 1000 else []
    for text in texts:
        stream = bytepair.TokenStream(table)
        ids = b"".join(stream.push(text[i : i + size]) for i in range(0, len(text), size)) + stream.finish()
        assert ids == library_ids(tokenizer, text)


def test_whole_texts_get_the_ids_of_the_tokenizers_library_in_less_time(tokenizer):
    rng = random.Random(8)
    whole, pieces = bytepair.TextEncoder(tokenizer), bytepair.Encoder(bytepair.MergeTable(tokenizer))
    rare = [" ".join("".join(rng.choices("etaoinshr", k=rng.randint(3, 12))) for _ in range(2000)) for _ in range(100)]
    for text in [*ODD_TEXTS, rare[0], " é\u0085\u00a0\t x" * 9, "ab" * 5000]:
        assert whole.encode(text or "") == library_ids(tokenizer, text)
    long_run = " \n" * 1_500_000 + "end"
    assert whole.encode(long_run) == pieces.encode([long_run])[0]
    begin = time.process_time()
    ids = [whole.encode(text) for text in rare]
    middle = time.process_time()
    assert ids == pieces.encode(rare)
    assert middle - begin < time.process_time() - middle


def test_token_files_give_back_every_id(spark, scratch, tokenizer):
    ids = np.array([0, 5, 255, 256, 70_000, 2**32 - 1] * 300, np.uint32)
    levels = token_files.pack(ids)
    assert (token_files.unpack(levels) == ids).all()
    assert [token_files.token_at(levels, i) for i in range(len(ids))] == ids.tolist()
    rows = [(9 - i, t) for i, t in enumerate(ODD_TEXTS[:8])]
    token_files.write_token_files(table(spark, rows), f"{scratch}/tokens", tokenizer)
    got = sorted(token_files.read_token_files(spark, f"{scratch}/tokens").collect())
    start = 0
    for row, (i, text) in zip(got, sorted(rows), strict=True):
        n = len(library_ids(tokenizer, text)) // 4 + 1
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, n)
        start += n


def test_licence_places(spark):
    rows = [
        (1, "Released under the MIT License. MIT LICENSE"),
        (2, "GNU General Public License, as published by the Free Software Foundation, either version 3"),
        (3, "gnu general public licence version 3"),
        (4, None),
        (5, "CC BY-NC 4.0"),
    ]
    got = {r.doc_id: r for r in license_templates.scan_licenses(table(spark, rows)).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].labels) == (2, 3, 5, "mit")
    assert got[2].labels == "gpl,gpl-3" and got[3].n_base == 0 and got[3].first_word is None
    assert (got[4].n_words, got[4].labels, got[4].score) == (0, "", 0.0)
    assert got[5].base_labels == "cc-by" and "cc-by-nc" in got[5].labels
    with pytest.raises(ValueError):
        license_templates.compile_template("a <<beginOptional>> b")


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_repeated_passages_equal_brute_force(spark, reuse):
    # Which text goes must not depend on whether Spark keeps an exchange or runs it again.
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        check_repeated_passages(spark)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")


def check_repeated_passages(spark):
    rng = random.Random(2)
    parts = ["".join(rng.choices("abc de", k=rng.randint(5, 120))) for _ in range(20)]
    rows = [(rng.choice([None, *range(60)]), "".join(rng.choices(parts, k=rng.randint(0, 5))) + rng.choice(["", "é🙂" * 20, "a" * 130])) for _ in range(120)]
    rows += [(7, None), (8, "")]
    order = lambda i: -1 if i is None else i
    first = {}
    for i, text in rows:
        raw = (text or "").encode()
        for p in range(len(raw) - 49):
            first[raw[p : p + 50]] = min(order(i), first.get(raw[p : p + 50], 10**9))
    expected = collections.Counter()
    for i, text in rows:
        raw = (text or "").encode()
        gone = {q for p in range(len(raw) - 49) if first[raw[p : p + 50]] < order(i) for q in range(p, p + 50)}
        kept = bytes(b for q, b in enumerate(raw) if q not in gone)
        expected[i, len(raw), len(gone), sum(q - 1 not in gone for q in gone), hashlib.sha256(kept).hexdigest()] += 1
    for size in (3000, 1 << 22):
        got = repeated_passages.remove_repeated_passages(table(spark, rows), batch_bytes=size).collect()
        assert collections.Counter(map(tuple, got)) == expected
    clashing = table(spark, rows).withColumnRenamed("words", "_")
    cut = repeated_passages.cut_repeated_passages(clashing)
    assert cut.columns == clashing.columns and cut.count() == len(rows)


def test_passages_whose_hashes_agree_in_half_their_bits_stay(spark):
    # Invented bytes: one string of 20 in many surroundings, two of which have hashes with equal lower halves.
    rng = random.Random(7)
    letters = "abcdefghijklmnopqrstuvwxyz"
    some = "".join(rng.choices(letters, k=200_000))
    block = repeated_passages.Block([(0, 0, some.encode())])
    at = int(np.argmin((block.sums[20:] - block.sums[:-20]) * block.back[: len(some) - 19]))
    texts = [some[i : i + 15] + some[at : at + 20] + some[i + 15 : i + 30] for i in range(0, len(some) - 30)]
    block = repeated_passages.Block([(i, 0, t.encode()) for i, t in enumerate(texts)])
    low = block.hash(block.begins, 50).astype(np.uint32) | np.uint32(2)
    order = np.argsort(low, kind="stable")
    twins = np.flatnonzero(low[order][1:] == low[order][:-1])
    assert len(twins)
    rows = [(k, texts[order[twins[0] + k]]) for k in (0, 1)]
    got = repeated_passages.remove_repeated_passages(table(spark, rows), batch_bytes=50).collect()
    assert [r.n_removed for r in got] == [0, 0]


def test_near_duplicates(spark):
    rng = random.Random(3)
    base = [str(rng.random()) for _ in range(200)]
    near, far = [*base], [*base]
    near[50] = "changed"
    far[::9] = ["other"] * len(far[::9])
    rows = [(5, " ".join(base)), (3, " ".join(near)), (9, " ".join(base)), (4, " ".join(far)), (1, None), (2, ""), (None, "two words")]
    got = {r.doc_id: r.class_id for r in dart_minhash.near_duplicates(table(spark, rows)).collect()}
    assert got == {5: 3, 3: 3, 9: 3, 4: 4, 1: 1, 2: 1, None: None}
    assert {r.doc_id for r in dart_minhash.keep_one_of_each(table(spark, rows)).collect()} == {3, 4, 1, 2, None}


def test_only_texts_to_compare_reach_a_join(spark):
    rows = spark.range(-5000, 5000).selectExpr("if(id = 0, null, id) doc_id", "string(id) text")
    ids = rows.where("doc_id % 50 = 0").select("doc_id")
    got = {r.doc_id for r in dart_minhash._wanted(rows, ids.union(ids)).collect()}
    assert {r.doc_id for r in ids.collect()} <= got and len(got) < 210
    assert dart_minhash._wanted(rows, ids.limit(0)).count() == 0


def test_near_duplicate_classes_equal_brute_force_in_a_spread_out_group(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(250):
        words = list(rng.choice(texts[-40:]) if texts and rng.random() < 0.7 else base)
        for i in rng.sample(range(120), rng.randint(1, 4)):
            words[i] = f"x{rng.randint(0, 10**6)}"
        texts.append(words)
    sets = [{tuple(w[i : i + 5]) for i in range(116)} for w in texts]
    expected = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both >= 0.8 * (len(a) + len(sets[j]) - both) and expected[i] != expected[j]:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if c == high else c for c in expected]
    assert 10 < len(set(expected)) < 240
    got = dart_minhash.near_duplicates(table(spark, [(i, " ".join(w)) for i, w in enumerate(texts)])).collect()
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(expected))


def test_similar_pairs_in_a_large_group_of_one_template_are_found(spark):
    # Invented texts: one template with a filling of its own in each, and pairs that share most of theirs.
    rng = random.Random(6)
    template = [f"w{i}" for i in range(300)]

    def filled(words, begin, end):
        return [*words[:begin], *(f"x{rng.getrandbits(60)}" for _ in range(end - begin)), *words[end:]]

    texts, partner = [], {}
    for _ in range(3000):
        texts.append(filled(template, 100, 138))
    for i in range(0, 400):
        partner[len(texts)] = i
        texts.append(filled(texts[i], 200, 226))
    expected = {i: partner.get(i, i) for i in range(len(texts))}
    got = dart_minhash.near_duplicates(table(spark, [(i, " ".join(w)) for i, w in enumerate(texts)])).collect()
    assert {r.doc_id: r.class_id for r in got} == expected


def test_dart_signatures_estimate_weighted_similarity():
    items = dart_minhash.mix(np.arange(1000, dtype=np.uint64))
    sets, owners = np.concatenate((items[:900], items[100:])), np.repeat([0, 1], 900)
    a, b = dart_minhash.signatures(sets, owners, 2, k=4000)
    assert abs((a == b).mean() - 0.8) < 0.03
    a, b = dart_minhash.signatures(sets, owners, 2, np.repeat([2.5, 1.5], 900), k=4000)
    assert abs((a == b).mean() - 0.5) < 0.04


def test_quality_measures(spark):
    line = " ".join(f"w{i}" for i in range(12))
    rows = [(1, f"{line}\n{line}\nlast $#"), (2, None), (3, " \t\n "), (4, " ".join(f"word{i}" for i in range(40)))]
    got = {r.doc_id: r for r in quality_rules.judge(table(spark, rows)).collect()}
    assert (got[1].n_words, got[1].n_dup_lines, got[1].n_repeat_words, got[1].n_symbols, got[1].base_failed) == (26, 1, 24, 2, True)
    assert (got[2].n_words, got[3].n_words, got[3].kept) == (0, 0, False)
    assert got[4].n_repeat_words == 0 and got[4].kept


def test_quality_measures_equal_their_definition(spark):
    rng = random.Random(8)
    ends = [" ", "\n", "\r\n", "\t", "\u0085", "\u2028", "\u00a0", "\x1c"]
    texts = ["".join(rng.choice(["a", "b", "$#", "é🙂"]) + rng.choice(ends) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    rows = list(enumerate(["abc \u0085", "\u2028", " x\u2029", "a b " * 50_000, *texts]))
    for r in quality_rules.judge(table(spark, rows)).collect():
        text = rows[r.doc_id][1]
        found = re.findall("[^\x20\x09-\x0d]+", text)
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        at = collections.defaultdict(list)
        for i in range(len(found) - 7):
            at[tuple(found[i : i + 8])].append(i)
        repeated = {j for places in at.values() if len(places) > 1 for i in places for j in range(i, i + 8)}
        expected = (len(found), sum(map(len, found)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(found) < 20 or 100 * len(repeated) > 30 * len(found))


def test_leaks_with_other_numbers(spark):
    # Invented questions.
    text = "A train leaves the town at 12 and rides 340 km to the coast before it turns back at 12 for home"
    items = spark.createDataFrame([(1, text), (2, None), (3, "too short")], "item_id long, text string")
    rows = [(1, f"intro words. {text} and more"), (2, text.replace("12", "15").replace("340", "99")), (3, text.replace("12", "15", 1)), (4, None), (5, "a clean text")]
    got = {r.doc_id: r for r in benchmark_templates.find_leaks(table(spark, rows), items).collect()}
    assert got.keys() == {1, 2} and got[1].n_changed == 0 and got[2].n_changed > 0


def test_leaks_are_found_at_every_place_and_with_a_word_more(spark):
    # Invented questions.
    words = "how many green bottles stand on the old wall after three of them fell down".split()
    named = "in the morning the tall baker Anna Miller sells warm bread to all her many neighbours".split()
    items = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(named)), (3, "which river is long")], "item_id long, text string")
    more = [*words[:7], "very", *words[7:]]
    less = " ".join(named).replace("Anna Miller", "Paul")
    rows = [(10 * k + i, "so " * k + text) for k in range(5) for i, text in enumerate((" ".join(words), " ".join(more), less))]
    got = {(r.doc_id, r.item_id, r.first_word) for r in benchmark_templates.find_leaks(table(spark, rows), items).collect()}
    assert got == {(10 * k + i, 1 + i // 2, k) for k in range(5) for i in range(3)}


def test_a_common_phrase_is_no_leak_of_a_short_item(spark):
    # Invented questions.
    items = spark.createDataFrame([(1, "what is the value of seven apples"), (2, "what is the value of the old house")], "item_id long, text string")
    rows = [(1, "nobody asks what is the value of a friend"), (2, "so what is the value of seven apples today"), (3, "what is the value of a friend"), (4, "what is the value of seven friends")]
    got = benchmark_templates.find_leaks(table(spark, rows), items).collect()
    assert [(r.doc_id, r.item_id) for r in got] == [(2, 1)]


def test_ledger_counts_each_batch_once(spark, scratch, tokenizer):
    counts = token_rollups.count_tokens(table(spark, [(1, "one two"), (2, None), (3, "three")]), tokenizer, "v1")
    ledger = token_rollups.TokenLedger(spark, f"{scratch}/ledger")
    assert ledger.totals().count() == 0
    assert ledger.commit("a", token_rollups.signed(counts, "insert")) and not ledger.commit("a", token_rollups.signed(counts, "insert"))
    (before,) = ledger.totals().collect()
    assert (before.n_docs, before.n_tokens) == (3, 3)
    ledger.commit("b", token_rollups.signed(counts.where("doc_id = 3"), "delete"))
    ledger.commit("c", token_rollups.signed(counts.where("doc_id = 1").selectExpr("*", "n_tokens - 5 as old"), "revise", "old"))
    (after,) = ledger.totals().collect()
    assert (after.n_docs, after.n_tokens) == (2, 2 + 5)


def test_toxic_segments_and_scores(spark):
    scores = toxicity.WordScores({"b": 0.17, "c": 0.33}, {}, 1.0)
    assert toxicity.segments("x b x x x x x x c x c".split(), scores) == [(1, 2, pytest.approx(0.17)), (8, 11, pytest.approx(0.61))]
    # Invented insults in invented prose.
    rng = random.Random(4)
    prose = lambda: [f"{rng.choice(['house', 'river', 'green', 'stone'])}{rng.randint(0, 20)}" for _ in range(20)]
    rows = [(i, " ".join(prose() + ["zorkhead"] * (i % 4 == 0) + prose() + ["zorkface"] * (i % 4 == 0) + prose())) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    docs = table(spark, [*rows, (900, None), (901, "")])
    learned = toxicity.learn(docs, labels)
    got = {r.doc_id: r.predicted for r in toxicity.score_documents(docs, learned).collect()}
    assert got == {**{i: int(i % 4 == 0) for i in range(600)}, 900: 0, 901: 0}


def test_page_text(spark):
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a>Home</a></li></ul></nav><article><h1>A &amp; B</h1>
    <p>First  part,<br>still first.<p>Second part of the story.</article><div class="comments"><p>Nice story, thanks a lot.</p></div><footer>&copy; us</footer><a hr"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_content.extract(pages).collect()}
    assert got == {1: "A & B\nFirst part, still first.\nSecond part of the story.", 2: "", 3: ""}


def test_empty_tables(spark, tokenizer):
    docs = table(spark, [])
    assert bytepair.encode_decode(docs, tokenizer).count() == 0
    assert license_templates.scan_licenses(docs).count() == 0
    assert dart_minhash.near_duplicates(docs).count() == 0
    assert repeated_passages.remove_repeated_passages(docs).count() == 0
    assert quality_rules.judge(docs).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_documents(docs, toxicity.learn(docs, labels)).count() == 0
    assert benchmark_templates.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_pipeline_keeps_clean_documents_and_their_first_copies(spark, scratch, small_tables_dir, tokenizer):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_tables_dir}/documents.parquet")
    toxic = spark.read.parquet(f"{small_tables_dir}/labels.parquet").where("toxic = 1")
    got = corpus_pipeline.run(spark, small_tables_dir)
    assert set(got.columns) == {"doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "lossless"}
    kept = {r.doc_id for r in got.where("lossless").collect()}
    assert len(kept) == got.count() and kept <= {r.doc_id for r in docs.select("doc_id").collect()}
    bad = {r.doc_id for r in toxic.collect()}
    classes = {r.doc_id: r.class_id for r in dart_minhash.near_duplicates(docs.join(toxic, "doc_id", "left_anti")).collect()}
    # All but leaks are still there, as one document of each class. So few labels teach only some toxic words.
    assert len(kept - bad) > 0.9 * len(set(classes.values())) and len(kept & bad) < 0.5 * len(bad)
