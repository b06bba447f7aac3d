"""Texts addressed by their content, so that work on a text is done once and kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_content(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns``, ``text`` (null as empty) and ``content``, the SHA-256 digest of its UTF-8 bytes."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(*columns, text.alias("text"), F.unhex(F.sha2(text, 256)).alias("content"))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``content`` and ``text``, once per different text.

    Copies are dropped in the tasks that read them, before anything is
    shuffled, so a text held by a third of all rows moves a few times only.
    """
    return with_content(docs).select("content", "text").dropDuplicates(["content"])
