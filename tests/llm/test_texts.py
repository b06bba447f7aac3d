"""Near duplicates, quality, fingerprints, token ids, token counts and secrets against plain versions.

All texts, credentials among them, are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimsmith.llm.byte_pairs import PATTERN, _from_file, decode_tokens, encode_texts, read_vocabulary
from dimsmith.llm.fingerprints import add_fingerprints, likeness
from dimsmith.llm.near_duplicates import Forest, near_duplicate_groups
from dimsmith.llm.quality import held_out, score_quality, train_quality_model
from dimsmith.llm.secrets import RULES, new_ledger, redact_secrets, scan_secrets
from dimsmith.llm.token_counts import count_tokens
from dimsmith.operators.versioned import VersionedTable
from dimsmith.workspace import Warehouse
from tests.conftest import data_dir

ODD = [None, "", " \n\t ", "one", "One", "two words", "x" * 70_000, "é 中文 🎉", "a  b\n c <|endoftext|> d's", "\x00 \x1c \x85 end "]
SCHEMA = "doc_id long, text string, source string"


def frame(spark, texts):
    return spark.createDataFrame([(i, text, "s") for i, text in enumerate(texts)], SCHEMA)


def plain_groups(texts, words, percent):
    """Every pair compared: the smallest reachable index per text."""
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(found[i:i + words]) for i in range(len(found) - words + 1)} if len(found) >= words else {tuple(found)}
        sets.append(runs - {()})
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return [(len(found), g) for found, g in zip(sets, group)]


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return " ".join(words)


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, words, percent):
    draw = random.Random(1)
    texts = list(ODD) + ["same text here again"] * 5
    for _ in range(12):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.choice([8, 60, 200]))]
        texts += [edited(draw, base, k) for k in (0, 0, 1, 2, 3, 5, 9)]
    got = {r.doc_id: r for r in near_duplicate_groups(frame(spark, texts), Forest(words=words, percent=percent)).collect()}
    want = plain_groups(texts, words, percent)
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_near_duplicates_among_many_texts_just_below_the_limit(spark):
    """All texts share 410 of 452 words, a similarity of 0.830; only 20 pairs share 6 more and reach 0.852."""
    common = [f"c{i}" for i in range(410)]
    texts = []
    for i in range(800):
        own = [f"p{i // 2}-{k}" if i < 40 and k < 6 else f"t{i}-{k}" for k in range(42)]
        texts.append(" ".join(common + own))
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(frame(spark, texts), Forest(words=1, percent=85)).collect()}
    assert got == {i: i - i % 2 if i < 40 else i for i in range(800)}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicate_groups(frame(spark, []).limit(0)).count() == 0


def test_quality_on_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")
    model = train_quality_model(docs, labels.filter(~held_out()))
    rows = score_quality(docs, model).join(labels.filter(held_out()), "doc_id").collect()
    assert np.mean([(r.score >= 0.3) == (r.quality == 1) for r in rows]) > 0.95


def test_quality_of_odd_texts_and_without_labels(spark):
    docs = frame(spark, ODD)
    model = train_quality_model(docs, spark.createDataFrame([(0, None)], "doc_id long, quality int"))
    rows = score_quality(docs.withColumn("score", docs.doc_id), model).collect()
    assert len(rows) == len(ODD) and all(r.score == 0.5 for r in rows)


def test_fingerprints_estimate_weighted_similarity(spark):
    draw = random.Random(2)
    base = [f"w{draw.randrange(50)}" for _ in range(400)]
    pairs = [(i, " ".join(base), edited(draw, base, 40 * i)) for i in range(6)] + [(9, None, ""), (10, "One", "one"), (11, "", "one")]
    docs = spark.createDataFrame(pairs, "doc_id long, a string, b string")
    made = add_fingerprints(docs, fa="a", fb="b").withColumn("near", likeness(F.col("fa"), F.col("fb")))
    got = {r.doc_id: r.near for r in made.collect()}
    for i, a, b in pairs[:6]:
        bags = [Counter(zip(t.split(), t.split()[1:])) for t in (a, b)]
        true = sum((bags[0] & bags[1]).values()) / sum((bags[0] | bags[1]).values())
        assert abs(got[i] - true) < 0.17
    assert got[0] == got[9] == got[10] == 1 and got[11] < 0.1


def test_token_ids_equal_the_library_and_decode_exactly(spark):
    import tiktoken

    vocabulary = read_vocabulary()
    reference = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=_from_file(vocabulary, PATTERN).ranks, special_tokens={})
    draw = random.Random(3)
    bits = ["a", "aa", " ", "  ", "\n", "\t", " ", "'s", "1", "é", "中", "🎉", "the", "ing", "%%", "<|endoftext|>", "\r\n", "abab"]
    texts = ODD + ["".join(draw.choices(bits, k=draw.randrange(15))) for _ in range(500)]
    rows = decode_tokens(encode_texts(frame(spark, texts), vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.tokens, "<u4").tolist() == reference.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library_and_are_kept(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as file:
        data = file.read()
    texts = [t for t in ODD if t is None or len(t) < 1000] + ["the end. " * 20] * 3
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        want = [len(ids) for ids in SentencePieceProcessor(model_file=path).encode([t or "" for t in texts])]
    else:
        from tokenizers import Tokenizer

        want = [len(e) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    cache = VersionedTable(spark, Warehouse.for_run(spark, "test_counts").path("counts"), new=True)
    for _ in range(2):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(frame(spark, texts), cache, name, data).collect()}
        assert [got[i] for i in range(len(texts))] == [(len((t or "").encode()), n) for t, n in zip(texts, want)]
        assert cache.current().count() == len({t or "" for t in texts})


def test_secrets_are_found_once_per_text_and_rule(spark):
    key = "AKIA" + "A1" * 8
    texts = [None, "", f"é password = 'hunter2hunter2' {key}", f"x {key}", f"x {key}", "token: short", "0a" * 16, "secret: token:abcdefgh12"]
    docs, ledger = frame(spark, texts), new_ledger(spark)
    some = {r.doc_id: r.findings for r in scan_secrets(docs, ledger, RULES[:2]).collect()}
    assert [(f.kind, f.start, f.end) for f in some[2]] == [("assign", 2, 28), ("access", 30, 50)]
    assert some[3] == some[4] and not some[0] and not some[5] and not some[6] and not some[7]
    every = {r.doc_id: r.findings for r in scan_secrets(docs, ledger).collect()}
    assert [f.kind for f in every[6]] == ["hex"] and every[2] == some[2]
    scans = ledger.current().count()
    scan_secrets(docs, ledger).collect()
    assert ledger.current().count() == scans
    hidden = {r.doc_id: r.text for r in redact_secrets(docs, ledger).collect()}
    assert hidden[3] == "x [access]" and hidden[0] is None and hidden[5] == texts[5]
