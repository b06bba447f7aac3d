"""Source mixing, chat logs, web pages, nearest vectors and the whole pipeline on small made-up rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from dimsmith.llm.chat import conversation_digests, fold_events, format_conversations, read_back
from dimsmith.llm.mixing import mix_sources, schedule_sources
from dimsmith.llm.neighbours import nearest_neighbours
from dimsmith.llm.pages import extract_main_text, main_text
from tests.conftest import data_dir


def test_sources_stay_within_a_block_of_their_weight(spark):
    rows = [(i, "x" * 100, "abc"[min(i % 6, 2)]) for i in range(3000)] + [(9000, None, None), (9001, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = schedule_sources(docs, {"a": 3, "b": 2, "c": 5}, slots=10, block_chars=1000).collect()
    assert sorted(r.doc_id for r in plan) == sorted(r[0] for r in rows)
    assert all(r.release <= r.slot < r.deadline for r in plan)
    owner = {r.slot: r.source for r in plan}
    assert len({(r.slot, r.source, r.block) for r in plan}) == len(owner)
    weights = Counter({"a": 3, "b": 2, "c": 5, "": 1})
    end = min(max(s for s, o in owner.items() if o == name) for name in "abc")
    done = Counter()
    for slot in range(end):
        done[owner.get(slot)] += 1
        for name in "abc":
            assert abs(done[name] - (slot + 1) * weights[name] / 11) < 1
    mixed = mix_sources(docs, {"a": 3}, 10, 1000)
    assert mixed.columns == docs.columns and mixed.count() == len(rows)
    assert schedule_sources(docs.limit(0)).count() == 0


def test_events_fold_into_final_messages(spark):
    events = [(1, 1, 1, "delta", "user", "hel"), (1, 1, 2, "delta", None, "lo"), (1, 2, 3, "delta", "assistant", "bad"),
              (1, 2, 4, "regenerate", "assistant", "go"), (1, 2, 5, "delta", None, "od"), (1, 1, 6, "edit", "user", "hi"),
              (1, 3, 7, "delta", None, None)]
    log = spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string")
    got = {r.message: (r.role, r.text) for r in fold_events(log).collect()}
    assert got == {1: ("user", "hi"), 2: ("assistant", "good"), 3: ("", "")}


def test_control_strings_survive_the_round_trip(spark):
    said = r"<|end|> \<|text|> </s>[INST] <<SYS>> \\ é"
    rows = [(1, 0, "user", said), (1, 1, "assistant", said), (1, 1, "assistant", said), (1, None, None, None), (2, 0, "assistant", "")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = format_conversations(chats)
    for text in (r.formatted for r in made.collect()):
        assert "[INST]" not in text and "</s>" not in text
    got = {r.conv_id: r for r in read_back(made).collect()}
    assert [tuple(t) for t in got[1].turns] == [("", ""), ("user", said), ("assistant", said), ("assistant", said)]
    assert got[1].loss_text == said * 2 and got[2].loss_text == ""
    assert conversation_digests(chats.limit(0)).count() == 0


PAGE = """<html><head><title>T</title><script>var a = "</p><p>no";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=1>Menu</a><li><a href=2>More</a></ul></nav>
<div class="cookie-notice">We use cookies on this site.</div>
<{main}><h1>A &amp; B</h1><p>First   <b>long</b> paragraph, with<br>a break in it.<p>Second one is unclosed
<form><input>Sign up</form><p>Short.</p><aside>See also</aside></{end}>
<section id="comments"><p>A reader comment that is rather long, longer than the article's own text, to be left out.</p></section>
<footer>&copy; us</footer></body></html>"""


def test_only_the_article_of_a_page_is_kept(spark):
    shapes = [("article", "article"), ('div class="content"', "div"), ("main", "main")]
    rows = [(i, "u", PAGE.replace("{main}", a).replace("{end}", b)) for i, (a, b) in enumerate(shapes)]
    rows += [(7, None, None), (8, "u", ""), (9, "u", "plain text"), (10, "u", "<p>" * 3000 + "deep")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = "A & B\nFirst long paragraph, with a break in it.\nSecond one is unclosed\nShort."
    assert [got[i] for i in range(3)] == [want] * 3
    assert (got[7], got[8], got[9], got[10]) == ("", "", "plain text", "deep")


def test_names_alone_do_not_hide_the_article():
    story = "".join(f"<p>Paragraph {i} of a long story that goes on for a while, with words in it.</p>" for i in range(6))
    told = [f"Paragraph {i} of a long story that goes on for a while, with words in it." for i in range(6)]
    menu = "<div class='menu'><a href=1>One</a><a href=2>Two</a></div>"
    wrapped = main_text(f"<body>{menu}<div class='site has-sidebar'><h1>Title</h1>{story}<div class='sidebar'>Other news</div></div></body>")
    assert wrapped.split("\n") == ["Title", *told]
    assert main_text(f"<body><form action=x>{menu}{story}<input></form></body>").split("\n") == told
    assert main_text(f"<article>{story}<h2 id='related-work'>Related work</h2>{story}</article>").split("\n") == [*told, "Related work", *told]
    assert main_text(f"<article><p class='ad'>Buy this<h2>Part</h2><div>{story}</div></article>").split("\n") == ["Part", *told]
    comments = f"<section id='comments'>{story * 3}</section>"
    assert main_text(f"<body><div class='post has-comments'><h1>Title</h1>{story}{comments}</div></body>").split("\n") == ["Title", *told]


def test_nearest_vectors_reach_the_recall(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(3000, 24)) * draw.uniform(0.5, 2, size=(3000, 1))
    vectors[5] = vectors[25]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] + [1.0] * 23), (5060, [None] + [1.0] * 23), (5080, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.filter("vec_id % 20 = 0"), 10).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-9
    hits = []
    for query in range(0, 3000, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits.append(len(set(np.argsort(-scores, kind="stable")[:10].tolist()) & set(got[query])) / 10)
    assert len(got) == 150 and np.mean(hits) >= 0.9
    few = nearest_neighbours(table.filter("vec_id < 4"), table.filter("vec_id = 0"), 10)
    assert sorted(r.vec_id for r in few.collect()) == [1, 2, 3]
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    tokens = corpus_pipeline.run(spark, folder)
    good = spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1")
    assert tokens.filter(F.col("n_tokens") > 0).join(good, "doc_id").count() > 0.8 * good.count()
