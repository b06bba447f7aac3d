"""Secrets in documents, found once per text and rule and kept in a ledger.

The ledger has a row for every text that was scanned, named by the digest of its
content, with the versions of the rules that ran and what they found. A later run
scans only texts or rules that the ledger does not cover, and joins the findings
back to every document that has the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimsmith.llm.batches import by_size
from dimsmith.llm.contents import distinct_texts, with_content
from dimsmith.operators.versioned import VersionedTable
from dimsmith.workspace import Warehouse


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, from the left and without overlaps, whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]


# parts of a private key: what separates its lines (in code also as escapes), its characters and its closing line
_GAP, _BASE64, _END = r"(?:\s|\\[nr])+", "[A-Za-z0-9+/]", "-----END [A-Z ]*PRIVATE KEY-----"
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
    # a line of a key must follow, so that a mere mention of the opening line is no secret
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:\s*[A-Z][A-Za-z]*-[A-Z][A-Za-z]*:[^\n]*)*(?:"
         + rf"(?:{_GAP}(?:{_BASE64}{{40,}}={{0,2}}|{_BASE64}+={{1,2}}))+(?:(?:{_GAP}{_BASE64}+)?{_GAP}{_END})?|{_GAP}{_BASE64}+{_GAP}{_END})"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
)
BASE_KINDS = ("assign", "access", "hex")
_FINDINGS = "array<struct<version:string,kind:string,place:int,start:int,end:int>>"


def _scan(rules: tuple[Rule, ...]):
    ready = {rule.version: (re.compile(rule.pattern, re.ASCII), place, rule) for place, rule in enumerate(rules)}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1):
            found = []
            for text, versions in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                spans = []
                for version in versions:
                    pattern, place, rule = ready[version]
                    spans += [{"version": version, "kind": rule.kind, "place": place, "start": match.start(), "end": match.end()}
                              for match in pattern.finditer(text) if len(match[rule.group]) >= rule.least]
                found.append(spans)
            kind = pa.list_(pa.struct([("version", pa.string()), ("kind", pa.string()), ("place", pa.int32()),
                                       ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, kind)],
                                             names=["content", "versions", "findings"])

    return scan


def found_secrets(docs: DataFrame, ledger: VersionedTable, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``content`` and ``findings`` of the texts that hold a secret, after scanning what the ledger lacks.

    Findings are sorted by start, then by the order of ``rules``; offsets count
    code points and exclude the end.
    """
    wanted = [rule.version for rule in rules]
    every = F.array(*map(F.lit, wanted))
    texts, have = distinct_texts(docs), ledger.current()
    if have is None:
        texts = texts.withColumn("versions", every)
    else:
        seen = have.groupBy("content").agg(F.flatten(F.collect_set("versions")).alias("seen"))
        texts = (texts.join(seen, "content", "left")
                 .select("content", "text", F.array_except(every, F.coalesce("seen", F.array().cast("array<string>"))).alias("versions"))
                 .filter(F.size("versions") > 0))
    known = ledger.append(texts.mapInArrow(_scan(rules), f"content binary, versions array<string>, findings {_FINDINGS}"))
    current = F.filter(F.flatten(F.collect_list("findings")), lambda x: x.version.isin(wanted))
    in_order = F.array_sort(F.transform(current, lambda x: F.struct(x.start, x.place, x.end, x.kind)))
    return (known.filter(F.size("findings") > 0).groupBy("content").agg(in_order.alias("findings"))
            .filter(F.size("findings") > 0))


def scan_secrets(docs: DataFrame, ledger: VersionedTable, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``findings`` of every whole text.

    A null text is empty and has no findings. Repeated rows each get the findings
    of their text. Other columns are not read.
    """
    found = found_secrets(docs, ledger, rules)
    nothing = F.array().cast(found.schema["findings"].dataType)
    return (with_content(docs, "doc_id").select("doc_id", "content").join(found, "content", "left")
            .select("doc_id", F.coalesce("findings", nothing).alias("findings")))


def span_list(findings: Column) -> Column:
    """``kind:start:end`` of each finding, joined by commas."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def new_ledger(spark: SparkSession) -> VersionedTable:
    """An empty ledger in the shared folder."""
    return VersionedTable(spark, Warehouse.for_run(spark, "secrets").path("ledger"), new=True)


def redact_secrets(docs: DataFrame, ledger: VersionedTable, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every found span replaced by ``[kind]`` and ``n_chars``, if there, brought up to date.

    Texts without findings, null ones included, stay as they are. Overlapping
    spans are replaced as one, under the name of the first.
    """
    found = found_secrets(docs, ledger, rules)
    joined = docs.join(found, F.unhex(F.sha2(docs["text"], 256)) == found["content"], "left").select(docs["*"], found["findings"])
    docs_columns, at = docs.columns, docs.columns.index("text")

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, at):
            texts = batch.column(at).to_pylist()
            for i, findings in enumerate(batch.column(len(docs_columns)).to_pylist()):
                parts, end = [], 0
                for span in findings or ():
                    if span["start"] >= end:
                        parts += [texts[i][end:span["start"]], f"[{span['kind']}]"]
                    end = max(end, span["end"])
                if parts:
                    texts[i] = "".join([*parts, texts[i][end:]])
            columns = list(batch.columns[:len(docs_columns)])
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=docs_columns)

    out = joined.mapInArrow(redact, T.StructType([T.StructField(f.name, f.dataType) for f in docs.schema]))
    if "n_chars" in docs_columns:
        out = out.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
                             .cast(docs.schema["n_chars"].dataType))
    return out


def run_secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document, from an empty ledger."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = scan_secrets(docs, new_ledger(spark))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("findings", lambda x: x.kind.isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("findings")).alias("spans"))
