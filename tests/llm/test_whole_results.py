"""Order of the encoded corpus, fingerprints of long texts and keys with headers, on made-up rows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

import corpus_pipeline
from dimsmith.llm.fingerprints import add_fingerprints, likeness
from dimsmith.llm.secrets import RULES


def test_encoded_documents_keep_the_stored_order(spark, tmp_path):
    docs = spark.range(40).select((F.col("id") * 7 % 40).alias("doc_id"), F.repeat(F.lit("word "), F.col("id").cast("int") * 50).alias("text"))
    docs.repartitionByRange(4, F.desc("doc_id")).sortWithinPartitions(F.desc("doc_id")).write.parquet(f"{tmp_path}/docs")
    tokens = corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/docs"), "")
    assert [r.doc_id for r in tokens.orderBy("position").collect()] == list(range(39, -1, -1))


def test_long_texts_without_common_words_are_not_alike(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60_000)) for name in "ab"]
    made = add_fingerprints(spark.createDataFrame([tuple(texts)], "a string, b string"), fa="a", fb="b")
    assert made.select(likeness(F.col("fa"), F.col("fb"))).first()[0] < 0.05


def test_private_keys_with_headers_are_covered_to_their_end():
    # the keys are made up for the test
    rule = next(rule for rule in RULES if rule.kind == "private_key")
    begin, end = "-----BEGIN RSA PRIVATE KEY-----\n", "-----END RSA PRIVATE KEY-----"
    key = begin + "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\nbWFkZSB1cA==\n"
    found = [m[0] for m in re.finditer(rule.pattern, f"a {key}{end} b {begin}bWFk\n{end} c {key}", re.ASCII)]
    assert found == [key + end, f"{begin}bWFk\n{end}", key.rstrip()]
    long = begin + "A1b2" * 16 + "\n" + "C3d4" * 16 + "\nE5f6"
    prose = " is how such a file begins. " + "Nothing secret follows here, only words - and a hyphen. " * 10
    found = [m[0] for m in re.finditer(rule.pattern, f"{begin.strip()}{prose}{long}\n{end}{prose}{long!r}", re.ASCII)]
    assert found == [f"{long}\n{end}", repr(long)[1:-7]]
