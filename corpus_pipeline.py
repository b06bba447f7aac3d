"""From raw documents to token ids: filter, deduplicate, redact, mix and encode a corpus.

Each stage takes what the one before it kept, reads only whole texts and returns
the columns of ``documents``; the last returns token ids and the position of each
document in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.byte_pairs import encode_texts, read_vocabulary
from dimsmith.llm.mixing import mix_sources
from dimsmith.llm.near_duplicates import near_duplicate_groups
from dimsmith.llm.quality import held_out, score_quality, train_quality_model
from dimsmith.llm.secrets import new_ledger, redact_secrets
from dimsmith.workspace import Warehouse

LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out())
    return score_quality(docs, train_quality_model(docs, labels)).filter(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    dropped = near_duplicate_groups(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in them replaced by the kind of secret."""
    return redact_secrets(docs, new_ledger(spark))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order that holds every source at its target weight throughout."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian 32-bit integers, with their number and ``position``.

    ``docs`` is a stored table. Its files are read in any order, so the order in
    which its rows were written is kept as ``position``: the numbers of the part
    and of the file within it, and the row in that file.
    """
    name = F.col("_metadata.file_name")
    position = F.struct(F.regexp_extract(name, r"^part-(\d+)", 1).cast("long").alias("part"),
                        F.regexp_extract(name, r"-c(\d+)\.", 1).try_cast("long").alias("file"),
                        F.col("_metadata.row_index").alias("row"))
    tokens = encode_texts(docs.select("doc_id", "text", position.alias("position")), read_vocabulary(), keep=("position",))
    return tokens.withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_first_copies),
    ("secrets", hide_secrets),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each returns in the shared folder."""
    store = Warehouse.for_run(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        docs = store.write(stage(spark, docs, sf_dir), f"stage-{number}")
    return STAGES[-1][1](spark, docs, sf_dir)
