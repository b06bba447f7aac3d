"""Conversation repair: the cheapest edits that make a chat log well formed.

A well-formed conversation is empty, or an optional system message followed by
turns of a user and the assistant. Every message can be kept, given another role
or deleted, and empty messages can be inserted, each at a price. The prices span
a lattice of messages read by last role written, and the cheapest repair is the
shortest path through it.

The path is found by an auction. Each node has a price, at first too low. A path
grows from a node to the neighbour that costs least, price included; where no
neighbour is worth a node's price, that price rises and the path draws back. In
the end the prices are exact distances, and the arcs whose cost equals the
difference of their ends' prices are those of all cheapest repairs. Of these the
first in alphabetical order is taken.

Spark sorts, labels and rewrites the messages. Only one character per message
goes through Python.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITE = " \t\n\x0b\x0c\r"
START, SYSTEM, USER, ASSISTANT = range(4)
#: The last role written, by initial, and the roles it may follow.
KEEPS = {"s": (SYSTEM, (START,)), "u": (USER, (START, SYSTEM, ASSISTANT)), "a": (ASSISTANT, (USER,))}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5


def _arcs(codes: str, node: int) -> list[tuple[str, int, int]]:
    """Edits possible at ``node``: initial, cost and next node, in alphabetical order.

    Node ``4 * i + role`` stands before message ``i`` with ``role`` written last.
    The node behind all others is the end.
    """
    i, last = divmod(node, 4)
    follower = ASSISTANT if last == USER else USER
    insert = ("I", INSERT, 4 * i + follower)
    if i == len(codes):
        return [insert] if last in (SYSTEM, USER) else [("", 0, 4 * i + 4), insert]
    code = codes[i]
    arcs = [("D", DELETE, node + 4), insert]
    if code == "-":
        return arcs
    more = TRUNCATED if code.isupper() else 0
    role, after = KEEPS.get(code.lower(), (START, ()))
    if last in after:
        arcs.append(("K", more, 4 * i + 4 + role))
    arcs.append(("R", REROLE + more, 4 * i + 4 + follower))
    return arcs


def node_prices(codes: str) -> list[int]:
    """The exact cost from every node to the end, by an auction from each node, last ones first.

    A path ends at the first node whose price is known to be exact, so the work
    grows in proportion to the number of messages.
    """
    end = 4 * len(codes) + 4
    prices, exact = [0] * (end + 1), [False] * end + [True]
    for origin in range(end - 1, -1, -1):
        if origin % 4 == 3 and origin + 1 < end:
            # no node before a message is nearer to the end than the nearest one behind it
            prices[origin - 3:origin + 1] = [min(prices[origin + 1:origin + 5])] * 4
        path = [origin]
        while not exact[path[-1]]:
            node = path[-1]
            worth, following = min((cost + prices[to], to) for _, cost, to in _arcs(codes, node))
            if prices[node] < worth:
                prices[node] = worth
                if len(path) > 1:
                    path.pop()
            else:
                path.append(following)
        for node in path:
            exact[node] = True
    return prices


@lru_cache(maxsize=10_000)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair, the first in alphabetical order of all such.

    ``codes`` has one character per message: ``-`` where it must go, else the
    initial of its role, in upper case where its text is truncated; any other
    character stands for an unknown role. The edits are Delete, Insert, Keep and
    Rerole, by their initials.
    """
    prices, node, edits = node_prices(codes), START, []
    while node < 4 * len(codes) + 4:
        edit, node = next((edit, to) for edit, cost, to in _arcs(codes, node) if cost + prices[to] == prices[node])
        edits.append(edit)
    return prices[START], "".join(edits)


def _sources(edits: str) -> list[int]:
    """Per message of the repaired conversation the number of the original one, or 0 where it was inserted."""
    found, at = [], 0
    for edit in edits:
        at += edit != "I"
        if edit != "D":
            found.append(at if edit != "I" else 0)
    return found


@F.pandas_udf(T.StructType().add("cost", T.LongType()).add("edits", T.StringType()).add("sources", T.ArrayType(T.IntegerType())))
def _repair(codes: pd.Series) -> pd.DataFrame:
    found = [cheapest_edits(each) for each in codes]
    return pd.DataFrame({"cost": [cost for cost, _ in found], "edits": [edits for _, edits in found],
                         "sources": [_sources(edits) for _, edits in found]})


def label_faults(rows: DataFrame) -> DataFrame:
    """Messages with ``position`` in their conversation, ``role`` and ``text`` (null as one space) and ``fault``.

    The order is that of ``turn``, nulls first, then of role and text. A message
    has one fault at most: ``blank`` without anything but white space,
    ``duplicate`` if an earlier one has the same role and text, ``truncated`` if
    it does not end in a full stop, an exclamation or a question mark.
    """
    said = rows.select("conv_id", "turn", *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")])
    placed = said.withColumn("position", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")))
    alike = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("position")
    core = F.btrim("text", F.lit(WHITE))
    fault = (F.when(core == "", "blank").when(F.row_number().over(alike) > 1, "duplicate")
             .when(~F.right(core, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return placed.withColumn("fault", fault)


def _code(role: Column, fault: Column) -> Column:
    known = F.when(F.left(role, F.lit(1)).isin("s", "u", "a"), F.left(role, F.lit(1))).otherwise("x")
    return F.when(fault.isin("blank", "duplicate"), "-").when(fault == "truncated", F.upper(known)).otherwise(known)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``) with its cheapest repair.

    ``messages`` are the repaired ones, ``edits`` and ``cost`` say how they came
    about. ``blank``, ``duplicate`` and ``truncated`` count the faulty messages,
    ``illegal`` the neighbours whose roles may not follow each other, and
    ``gaps`` the turns missing between the first and the last.

    Messages are ordered as in ``label_faults``. Null ids form a conversation of
    their own, other columns are not read, and an empty table gives no rows. A
    conversation is one value of the result, so it has to fit into a task.
    """
    faults = {name: F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")}
    turns = F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))
    found = (label_faults(rows).groupBy("conv_id")
             .agg(F.coalesce(turns, F.lit(0)).alias("gaps"), *faults.values(),
                  F.array_sort(F.collect_list(F.struct("position", "role", "text", "fault"))).alias("log")))
    initials = F.transform("log", lambda x: F.left(x.role, F.lit(1)))
    pairs = F.zip_with(initials, F.slice(initials, 2, F.size("log")), lambda a, b: F.concat(a, b))
    found = found.withColumns({
        "illegal": F.size(F.filter(pairs, lambda x: x.isNotNull() & ~x.isin("su", "ua", "au"))).cast("long"),
        "repair": _repair(F.array_join(F.transform("log", lambda x: _code(x.role, x.fault)), "")),
    })
    # users and assistants take turns in pairs, so only a system message in front makes the number odd
    offset = F.size("repair.sources") % 2

    def message(source: Column, at: Column) -> Column:
        old = F.get("log", source - 1)
        due = F.when((at - F.col("offset")) % 2 == 0, "user").otherwise("assistant")
        stays = (at < F.col("offset")) | (F.left(old["role"], F.lit(1)) == F.left(due, F.lit(1)))
        return F.struct(F.when(stays, old["role"]).otherwise(due).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    return found.withColumn("offset", offset).select(
        "conv_id", "gaps", *faults, "illegal", "repair.cost", "repair.edits", F.transform("repair.sources", message).alias("messages"))


def repair_digests(conversations: DataFrame, rows: DataFrame) -> DataFrame:
    """What was wrong with each of ``conversations`` and how it was repaired, with a digest of the repaired messages.

    ``conversations`` has a column ``conv_id``. One without any message in
    ``rows`` has no faults and an empty repair.
    """
    said = F.array_join(F.transform("messages", lambda x: F.concat(x.role, F.lit(":"), x.text)), "\n")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    found = repair_conversations(rows).select(F.col("conv_id").alias("id"), *counts, "edits", F.sha2(said, 256).alias("digest"))
    every = conversations.select("conv_id").distinct()
    return (every.join(found, every["conv_id"].eqNullSafe(found["id"]), "left")
            .select("conv_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts],
                    F.coalesce("edits", F.lit("")).alias("audit"), F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
