"""Source audit, sequence packing and spelling variants against plain Python versions, on small invented rows."""

from __future__ import annotations

import collections
import os
import random
import re
import string
import zlib

import numpy as np
import pytest

from graphcrate.llm import sequence_packing, source_divergence, spelling_variants
from graphcrate.llm.sequence_packing import Limits

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
DOCS = "doc_id long, text string, lang string, source string, term string, n long, word string, bucket int"


def table(spark, rows):
    """Rows of (doc_id, text, lang, source) with extra columns named like those the operators make."""
    return spark.createDataFrame([(*r, "x", 7, None, 1) for r in rows], DOCS)


def invented_texts(n, seed=1):
    rng = random.Random(seed)
    parts = ["ba", "na", "Ana", "é", "to", "lo", "ÿ", "the"]
    words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(60)]
    return [" ".join(rng.choices(words, weights=range(60, 0, -1), k=rng.choice([0, 1, 5, 80]))) for _ in range(n)]


def audited(rows, top, min_docs):
    """Every value from its definition."""
    count, docs = collections.Counter(), collections.Counter()
    groups = {(r[2] or "", r[3] or "") for r in rows}
    for _, text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
        count.update((lang or "", source or "", t) for t in terms)
        docs.update((lang or "", t) for t in set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for (l, t), n in docs.items() if l == lang and n >= min_docs]
        sources = [s for l, s in groups if l == lang]
        use = {s: [count[lang, s, t] for t in kept] for s in sources}
        use[None] = [sum(x) for x in zip(*use.values())]
        share = {s: [1 + 10**9 * (c + 1) // (sum(n) + len(kept)) for c in n] for s, n in use.items()}
        for s in sources:
            pairs = [(o, sum((p - q) ** 2 // q for p, q in zip(share[s], share[o]))) for o in sources if o != s]
            terms = [(t, (p - q) ** 2 // q) for t, c, p, q in zip(kept, use[s], share[s], share[None]) if c and p > q]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                found = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:limit]
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("top", [3, 200])
def test_source_audit_equals_its_definition(spark, monkeypatch, top):
    rng = random.Random(2)
    rows = [(i, t, rng.choice(["en", "en", None]), rng.choice(["a", "b", "c", None])) for i, t in enumerate(invented_texts(120))]
    rows += [(500, None, "en", "silent"), (501, "once", "it", "a"), (501, "once", "it", "b"), (502, "w " * 200_000, "en", "a")]
    monkeypatch.setattr(source_divergence, "BUCKET_TERMS", 20)
    got = source_divergence.audit_sources(table(spark, rows), top, 3).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == audited(rows, top, 3)


def test_skyband_keeps_what_few_others_dominate():
    rng = np.random.default_rng(3)
    high, low, name = rng.integers(0, 12, 3000), rng.integers(0, 12, 3000), rng.permutation(3000)
    beaten = [((high >= h) & (low <= l) & (name < n)).sum() for h, l, n in zip(high, low, name)]
    assert set(source_divergence.skyband(high, low, name, 5)) == set(np.flatnonzero(np.array(beaten) < 5))


def test_source_audit_of_no_documents(spark):
    assert source_divergence.audit_sources(table(spark, [])).count() == 0


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(texts, min_length, min_count):
    """Every pair of words compared."""
    runs = collections.Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)))
    count = {w: n for w, n in runs.items() if len(w) >= min_length and n >= min_count}
    close = {w: [v for v in count if near(v, w)] for w in count}
    best = {w: min(c, key=lambda v: (-count[v], v)) for w, c in close.items() if c}
    form = {w: v if (v := best.get(w)) and count[v] >= 2 * n else None for w, n in count.items()}
    out = set()
    for w in count:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, count[w], len(close[w]), count.get(form[w])))
    return out


def test_spelling_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    words = ["aabbé", "aaabbé", "abbéa", "ÿÿÿÿÿ", "banana", "$dollar"]
    for size in (3000, 900, 100):
        words += [w[:i] + rng.choice(["", "a", "é", w[i : i + 1] * 2]) + w[i + 1 :] for w in rng.choices(words, k=40) for i in [rng.randrange(len(w))]]
        words += rng.choices(words, k=size)
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(30)] + [None, "", "日本 ñandú×÷ NANDÚ", "banana " * 100_000]
    got = spelling_variants.spelling_variants(table(spark, [(i % 7, t, None, None) for i, t in enumerate(texts)])).collect()
    expected = variants(texts, 5, 3)
    assert any(r.form and r.form != r.root for r in got)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert spelling_variants.spelling_variants(table(spark, [])).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return sequence_packing.word_tokenizer_path()


def library_ids(tokenizer, texts):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)]


ODD_TEXTS = ["", " ", "A  b\t\nc", "don't I'LL", "x<|endoftext|>y <|endoftext|>", "日本語 🙂🙂 É é", "ΑΣ ΟΔΟΣ İ ß ſ", "12,345 $%", "a\x00b\x1cc\x85d", "x" * 30_000]


def test_word_encoder_equals_the_tokenizers_library(tokenizer):
    texts = ODD_TEXTS + invented_texts(50) + ["".join(random.Random(i).choices("aehinorst'S1é", k=9)) for i in range(3000)]
    encoder = sequence_packing.WordEncoder(tokenizer)
    assert [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in texts] == library_ids(tokenizer, texts)


def packed(rows, limits):
    """Pieces by example and by sequence, after checking that both are gapless and within the limits."""
    examples, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        examples[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at and r.length > 0
            at += r.length
        assert at <= limits.tokens and len(pieces) <= limits.segments and sum(r.n_loss for r in pieces) <= limits.loss
    return examples, sequences


def test_packed_documents_hold_every_id_once_with_little_padding(spark, tokenizer):
    texts = [None, *ODD_TEXTS, *invented_texts(900), "word " * 20_000]
    limits = Limits()
    rows = table(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    examples, sequences = packed(sequence_packing.pack_documents(rows, tokenizer).collect(), limits)
    for i, ids in enumerate(library_ids(tokenizer, [t or "" for t in texts])):
        ids, at = np.array([*ids, 1], "<u4"), 0
        for r in examples[i]:
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    sizes = [sum(r.length for r in s) for s in sequences.values()]
    padding = sum(0 if s & (s - 1) == 0 else limits.tokens - s for s in sizes)
    assert padding < 0.01 * sum(sizes)


def test_conversations_stay_whole_within_all_three_limits(spark, tokenizer):
    """Invented turns: only the answers bear loss."""
    rng, limits = random.Random(5), Limits(tokens=256, segments=6, loss=120)
    turns = [[(" ".join(["so"] * rng.randint(0, 40)), k % 2 == 1) for k in range(rng.choice([0, *[2, 4] * 8]))] for _ in range(300)]
    turns.append([("so " * 1000, False), ("yes " * 500, True)])
    rows = spark.createDataFrame(list(enumerate(turns)), "doc_id long, parts array<struct<text string, loss boolean>>")
    examples, sequences = packed(sequence_packing.pack(rows.coalesce(1), tokenizer, limits, with_ids=True).collect(), limits)
    for i, parts in enumerate(turns):
        answers = sum(len(t.split()) for t, loss in parts if loss) + bool(parts)
        assert sum(r.n_loss for r in examples[i]) == answers
        assert len(examples[i]) == 1 or i == len(turns) - 1
        assert sum(len(r.ids) for r in examples[i]) == 4 * examples[i][0].doc_tokens
    in_turn, room = 0, (0, 0, 0)
    for _, pieces in sorted(examples.items()):
        for size in ((r.length, 1, r.n_loss) for r in pieces):
            if any(a > b for a, b in zip(size, room)):
                in_turn, room = in_turn + 1, (limits.tokens, limits.segments, limits.loss)
            room = tuple(b - a for a, b in zip(size, room))
    assert len(sequences) < 0.9 * in_turn
    assert sequence_packing.pack(rows.limit(0), tokenizer).count() == 0
