"""Repeated lines and resampling against plain versions, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from dimsmith.llm import importance, repeated_lines
from dimsmith.llm.importance import Resampling, bucket_gains, noise, resample_documents, run_sums
from dimsmith.llm.repeated_lines import drop_repeated_lines, keep_bitmaps

SCHEMA = "doc_id long, text string, digest string, line string, first long, place long"


def frame(spark, rows):
    """Documents with more columns, whose names also occur inside the operators."""
    return spark.createDataFrame([(i, text, "", "", 0, 0) for i, text in rows], SCHEMA)


def plain_lines(rows, least):
    low = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(low)

    first = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None:
                first[key(line)] = min(i, first.get(key(line), i))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if i is None or len(key(line)) < least or first[key(line)] == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("common_share", [repeated_lines.COMMON_SHARE, 10, 1])
def test_repeated_lines(spark, monkeypatch, common_share):
    monkeypatch.setattr(repeated_lines, "COMMON_SHARE", common_share)
    draw = random.Random(7)
    stock = [f"line number {i} of them" for i in range(40)] + ["", "short", "  Shouted Line É  ", "shouted line É", "shouted line é", "\tx" * 20]
    rows = [(i, "\n".join(draw.choices(stock, k=draw.randrange(1, 9)) + ["The licence of all"] * (i % 3 > 0))) for i in range(0, 600, 2)]
    rows += [(1, None), (3, ""), (5, "\n\n"), (7, "\n".join(stock * 60)), (7, "line number 3 of them\nother text of seven"), (8, rows[4][1]),
             (None, "line number 1 of them"), (None, "line number 1 of them"), (9, "LINE NUMBER 1 OF THEM\r\n12345678é\n123456789é")]
    table = frame(spark, rows)
    assert sorted(map(tuple, drop_repeated_lines(table).collect()), key=str) == plain_lines(rows, 10)
    assert keep_bitmaps(table.limit(0)).count() == drop_repeated_lines(table.limit(0)).count() == 0


def plain_draw(rows, target, how):
    def features(text):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
        return len(words), [crc32(b" ".join(words[i:i + n])) % how.buckets for n in range(1, how.longest + 1) for i in range(len(words) - n + 1)]

    found = [(i, *features(text)) for i, text in rows]
    corpus, wanted = Counter(b for _, _, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    gains = bucket_gains([corpus[b] for b in range(how.buckets)], [wanted[b] for b in range(how.buckets)])
    out = []
    for i, words, f in found:
        weight = math.floor(sum(gains[b] for b in f) / len(f)) if f else 0
        out.append([i, len(f), weight, weight + noise(i, how.seed), None, words])
    able = sorted((r for r in out if r[5] >= how.words), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(able[:len(able) * how.percent // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=str)


@pytest.mark.parametrize("longest,block", [(1, 1 << 20), (2, 1 << 20), (3, 16)])
def test_resampling(spark, monkeypatch, longest, block):
    monkeypatch.setattr(importance, "BLOCK_BYTES", block)
    draw = random.Random(3)
    stock = "the cat sat on a mat In 1999 über-alles 中文 don't x_y Zoë".split()
    rows = [(i, " ".join(draw.choices(stock[i % 4:], k=draw.randrange(0, 60)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "\x00 !?"), (303, "mat " * 50_000), (7, rows[7][1]), (None, "cat " * 30)]
    target = ["the cat sat", None, "a mat on the mat", ""]
    how = Resampling(longest=longest, buckets=97, words=20, percent=25)
    goal = spark.createDataFrame([(text,) for text in target], "text string")
    if block > 16:
        got = resample_documents(frame(spark, rows), goal, how)
        assert sorted(map(tuple, got.collect()), key=str) == plain_draw(rows, target, how)
        assert resample_documents(frame(spark, []), goal, how).count() == 0
    for _, text in rows[:50]:
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
        runs = Counter(crc32(b" ".join(words[i:i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
        assert Counter(each for _, sums in run_sums((text or "").encode(), longest) for each in sums) == runs


def test_gains_are_rounded_down():
    assert bucket_gains([0, 9], [4, 0]) == [math.floor(1000 * math.log(5 * 11 / (1 * 6))), math.floor(1000 * math.log(11 / 60))]
