"""Near-duplicate documents by a MinHash LSH forest.

Each document is its set of word shingles, summed up in a signature of min-wise
hashes. The forest sorts all signatures several times, each time with the hashes
in another order, so that similar documents come to lie side by side: their
common prefix is long. Where few documents share a short prefix, all of them are
candidates for each other; where many do, the prefix is lengthened until the
region is small. Candidates are then compared on their full shingle sets, and
the confirmed links are closed to groups.

The forest finds most links cheaply, but not all of them where very many
documents are alike. A second, exact search therefore looks for links between
different groups. Two sets that are similar enough share some of their rarest
shingles, whatever order defines "rare", so only documents that do are compared.

Documents with equal sets are folded into one before the search, so copies cost
nothing however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.batches import by_size, utf8
from dimsmith.operators.components import connected_components
from dimsmith.llm.word_hashes import hash_words, least_hashes, word_sequences
from dimsmith.workspace import Warehouse

#: Bits of the filter that picks the documents of candidate pairs: 16 per pair, within these bounds (32 MB).
FILTER_BITS = (1 << 15, 1 << 28)
#: Rare shingles that two documents must share to be compared in the exact search.
MATCHES = 3
#: One document in so many is read to estimate how common shingles are, in a table of 2^LEVEL_BITS slots.
SAMPLE = 16
LEVEL_BITS = 20
#: Bits of the parity map of a set, by which most pairs of documents that are alike but not enough are told apart.
PARITY_BITS = 256
#: Comparisons of one shingle's documents that a task makes before they are spread over several.
SHARE_OF_WORK = 1_000_000


@dataclass(frozen=True)
class Forest:
    """How to compare documents.

    ``words`` per shingle and the ``percent`` of Jaccard similarity at which two
    documents are linked say what is found. The rest trades work for recall:
    ``hashes`` in a signature, sort ``orders``, the ``prefix`` that candidates
    share at least, and the ``region`` size above which the prefix is lengthened.
    Within a region each document is compared with the ``partners`` whose
    signatures agree most with its own.
    """

    words: int = 5
    percent: int = 80
    hashes: int = 128
    orders: int = 16
    prefix: int = 4
    region: int = 256
    partners: int = 6

    @property
    def least_agreement(self) -> int:
        """Equal signature values that a linked pair has in all but about one case of 5,000."""
        share = self.percent / 100
        return int(self.hashes * share - 3.5 * (self.hashes * share * (1 - share)) ** 0.5)


def _shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    shingles, at = word_sequences(*hash_words(texts), words)
    return [np.unique(shingles[a:b]) for a, b in zip(at, at[1:])]


def shingle_levels(docs: DataFrame, words: int) -> np.ndarray:
    """How common shingles are, on a logarithmic scale, by the leading bits of their hash.

    This is an estimate from some documents. It only sets the order in which
    shingles count as rare; any order finds the same links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 0):
            found = np.concatenate(_shingle_sets(utf8(batch.column(0)), words))
            slots, counts = np.unique(found >> np.uint64(64 - LEVEL_BITS), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64)), pa.array(counts.astype(np.int64))], names=["slot", "n"])

    some = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0).select("text")
    common = some.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).filter("n > 1").toArrow()
    levels = np.zeros(1 << LEVEL_BITS, dtype=np.uint8)
    levels[common["slot"].to_numpy()] = np.log2(common["n"].to_numpy())
    return levels


def _rarest(found: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """So many of the rarest shingles that any similar set shares ``MATCHES`` of them, or all that it must share."""
    shared = -(-len(found) * percent // 100)
    order = np.argsort(levels[found >> np.uint64(64 - LEVEL_BITS)], kind="stable")
    return found[order[:len(found) - shared + MATCHES]]


def _parity(found: np.ndarray) -> np.ndarray:
    """Whether an odd number of the hashes falls on each of ``PARITY_BITS`` places.

    Two sets differ in at least as many members as their maps do in bits.
    """
    odd = np.bincount((found & np.uint64(PARITY_BITS - 1)).astype(np.intp), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sign_documents(docs: DataFrame, forest: Forest) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets), ``signature``, the ``rarest`` shingles and ``parity``."""
    shared = docs.sparkSession.sparkContext.broadcast(shingle_levels(docs, forest.words))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1):
            sets = _shingle_sets(utf8(batch.column(1)), forest.words)
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([len(found) for found in sets], pa.int64()),
                pa.array([hashlib.blake2b(found.tobytes(), digest_size=16).digest() for found in sets], pa.binary()),
                pa.array([row.tobytes() for row in least_hashes(sets, forest.hashes)], pa.binary()),
                pa.array([_rarest(found, shared.value, forest.percent).view(np.int64) for found in sets], pa.list_(pa.int64())),
                pa.array([_parity(found) for found in sets], pa.list_(pa.int64())),
            ], names=["doc_id", "n_shingles", "set_key", "signature", "rarest", "parity"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(sign, "doc_id long, n_shingles long, set_key binary, signature binary, rarest array<long>, parity array<long>"))


def _regions(labels: np.ndarray, prefix: int, most: int) -> Iterator[tuple[int, int]]:
    """Runs of the sorted ``labels`` that share the shortest prefix which at most ``most`` rows share.

    Rows that agree on their whole label stay together in runs of ``most``,
    each of which overlaps the next by one row.
    """
    differ = labels[1:] != labels[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), labels.shape[1])
    todo = [(0, len(labels), prefix - 1)]
    while todo:
        start, end, depth = todo.pop()
        if depth >= prefix and end - start <= most:
            yield start, end
        elif depth >= labels.shape[1]:
            yield from ((at, min(at + most, end)) for at in range(start, end - 1, most - 1))
        else:
            cuts = np.flatnonzero(common[start:end - 1] <= depth) + start + 1
            edges = [start, *cuts.tolist(), end]
            todo += [(a, b, depth + 1) for a, b in zip(edges, edges[1:]) if b - a > 1]


def _region_pairs(labels: np.ndarray, partners: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one region whose labels agree enough, each row with its best partners."""
    n = len(labels)
    if n == 2:
        near = int(np.count_nonzero(labels[0] == labels[1]) >= least)
        return np.zeros(near, dtype=int), np.ones(near, dtype=int)
    agree = np.empty((n, n), dtype=np.int32)
    for row in range(n):
        agree[row] = np.count_nonzero(labels == labels[row], axis=1)
    np.fill_diagonal(agree, -1)
    if n <= partners + 1:
        left, right = np.nonzero(np.triu(agree >= least))
        return left, right
    best = np.argpartition(-agree, partners - 1, axis=1)[:, :partners]
    left = np.repeat(np.arange(n), partners)
    right = best.ravel()
    near = agree[left, right] >= least
    return left[near], right[near]


def candidate_pairs(classes: DataFrame, forest: Forest) -> DataFrame:
    """Pairs ``a`` < ``b`` of ids whose ``signature`` places them in one region of some sort order."""
    draw = np.random.default_rng(11)
    orders = [draw.permutation(forest.hashes) for _ in range(forest.orders)]

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            table = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint8).reshape(len(batch), -1)
            for tree, order in enumerate(orders):
                labels = np.ascontiguousarray(table[:, order])
                yield pa.RecordBatch.from_arrays([
                    pa.array([bytes([tree]) + row.tobytes() for row in labels], pa.binary()), batch.column(0),
                ], names=["label", "id"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_labels, kept_ids = np.zeros((0, forest.hashes + 1), dtype=np.uint8), np.zeros(0, dtype=np.int64)
        rest = iter(batches)
        while True:
            batch = next(rest, None)
            if batch is not None:
                if not len(batch):
                    continue
                new = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.uint8).reshape(len(batch), -1)
                kept_labels = np.concatenate((kept_labels, new))
                kept_ids = np.concatenate((kept_ids, batch.column(1).to_numpy()))
            # the last region may go on in the next batch, unless it is larger than a batch
            whole = len(kept_ids)
            if batch is not None:
                same = (kept_labels[:, :forest.prefix + 1] == kept_labels[-1, :forest.prefix + 1]).all(axis=1)
                open_rows = int(same.sum())
                whole = whole - open_rows if open_rows < 50_000 else whole
            left, right = [np.zeros(0, dtype=int)], [np.zeros(0, dtype=int)]
            if whole > 1:
                for start, end in _regions(kept_labels[:whole], forest.prefix + 1, forest.region):
                    a, b = _region_pairs(kept_labels[start:end, 1:], forest.partners, forest.least_agreement)
                    left.append(a + start)
                    right.append(b + start)
            a, b = kept_ids[np.concatenate(left)], kept_ids[np.concatenate(right)]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])
            if batch is None:
                return
            kept_labels, kept_ids = kept_labels[whole:], kept_ids[whole:]

    planted = classes.select("doc_id", "signature").mapInArrow(plant, "label binary, id long")
    return (planted.repartitionByRange("label", "id").sortWithinPartitions("label", "id")
            .mapInArrow(search, "a long, b long").distinct())


def shingle_sets(docs: DataFrame, words: int, pairs: DataFrame) -> DataFrame:
    """``doc_id`` and its whole set of shingle hashes, for the documents in ``pairs`` and a few others.

    The documents are picked where they are read, by a bitmap of hashed ids, so
    their texts need not be shuffled to meet the pairs.
    """
    least, most = FILTER_BITS
    bits = min(most, max(least, 1 << (16 * pairs.count()).bit_length()))

    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(bits))

    slots = pairs.select(slot("a").alias("slot")).union(pairs.select(slot("b")))
    marked = slots.groupBy(F.expr(f"slot div {least}").alias("part")).agg(F.bitmap_construct_agg(F.col("slot") % least).alias("bits"))
    bitmap = np.zeros((bits // least, least // 8), dtype=np.uint8)
    for row in marked.collect():
        bitmap[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            slots = whole.column(2).to_numpy()
            chosen = whole.filter(pa.array((shared.value[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1))
            for batch in by_size([chosen], 1):
                sets = _shingle_sets(utf8(batch.column(1)), words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([found.view(np.int64) for found in sets], pa.list_(pa.int64()))],
                    names=["doc_id", "shingles"])

    return (docs.filter(F.col("doc_id").isNotNull())
            .select(F.col("doc_id").cast("long").alias("doc_id"), "text", slot("doc_id").alias("slot"))
            .mapInArrow(collect, "doc_id long, shingles array<long>"))


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b"))
    shared = F.size(F.array_intersect("left", "right"))
    sizes = both.select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right")).alias("total"))
    return sizes.filter(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent).select("a", "b")


def pairs_across_groups(members: DataFrame, percent: int, store: Warehouse) -> DataFrame:
    """All pairs ``a`` < ``b`` of different groups that may reach the similarity, by their rarest shingles.

    ``members`` has ``doc_id``, ``n_shingles``, ``component``, ``rarest`` and
    ``parity``. A shingle of one group only is left out before its documents
    meet. Of the others, the documents outside the shingle's largest group are
    compared with all, and the work on a common shingle is spread over several
    tasks. Only pairs whose parity maps are near enough leave the comparison.
    """
    rows = members.select("doc_id", "n_shingles", "component", F.explode("rarest").alias("shingle"))
    across = (rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
              .filter("low < high").select("shingle"))
    rows = store.write(rows.join(store.write(across, "shared-shingles"), "shingle", "left_semi"), "postings")
    sizes = (rows.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle")
             .agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("all"), F.max("n").alias("most")))
    shares = F.expr(f"cast(1 + (all - most) * all div {SHARE_OF_WORK} as int)")
    rows = (rows.join(members.select("doc_id", "parity"), "doc_id")
            .join(sizes.select("shingle", "largest", shares.alias("shares")), "shingle"))
    few = rows.filter("component != largest").withColumn("share", F.pmod(F.xxhash64("doc_id"), "shares").cast("int")).alias("x")
    every = rows.withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).alias("y")
    larger, smaller = F.greatest("x.n_shingles", "y.n_shingles"), F.least("x.n_shingles", "y.n_shingles")
    apart = sum((F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    met = few.join(every, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.share") == F.col("y.share"))
                   & (F.col("x.component") != F.col("y.component")) & (smaller * 100 >= larger * percent)
                   & (apart * (100 + percent) <= (larger + smaller) * (100 - percent))
                   & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.doc_id") < F.col("y.doc_id"))))
    # of the shingles they must share, so many at most are not among the rarest of either
    shared = F.ceil(larger * percent / 100)
    common = F.greatest(F.lit(0), shared - MATCHES)
    needed = F.greatest(F.least(F.lit(MATCHES), shared), F.ceil((larger + smaller) * percent / (100 + percent)) - common)
    return (met.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"), needed.alias("needed"))
            .groupBy("a", "b").agg(F.count("*").alias("n"), F.first("needed").alias("needed")).filter("n >= needed").select("a", "b"))


def near_duplicate_groups(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id among the documents that links lead to,
    the document itself included; ``kept`` marks that one document of each
    group. A text that is null, empty or only white space has no shingles and is
    linked with nothing. Texts with fewer words than a shingle are linked when
    all their words are equal. A document without an id is a group of its own,
    with a null ``component_id``, and kept. Repeated rows of one id give repeated results.
    Only ``doc_id`` and ``text`` are read; other columns do not matter.
    """
    spark = docs.sparkSession
    store = Warehouse.for_run(spark, "near-duplicates")
    signed = store.write(sign_documents(docs, forest), "signatures")
    classes = (signed.filter("n_shingles > 0 and doc_id is not null").groupBy("set_key")
               .agg(F.min(F.struct("doc_id", "signature")).alias("first"))
               .select("set_key", "first.doc_id", "first.signature"))
    pairs = store.write(candidate_pairs(classes, forest), "pairs")
    sets = store.write(shingle_sets(docs, forest.words, pairs), "sets").dropDuplicates(["doc_id"])
    links = confirmed_links(pairs, sets, forest.percent)
    groups = store.write(connected_components(links, "a", "b", store), "first-groups")
    members = (signed.join(classes.select("doc_id"), "doc_id").dropDuplicates(["doc_id"])
               .join(groups.withColumnRenamed("vertex", "doc_id"), "doc_id", "left")
               .select("doc_id", "n_shingles", "rarest", "parity", F.coalesce("component", "doc_id").alias("component")))
    rest = Warehouse.for_run(spark, "near-duplicates")
    pairs = rest.write(pairs_across_groups(rest.write(members, "members"), forest.percent, rest), "pairs")
    if not pairs.isEmpty():
        sets = rest.write(shingle_sets(docs, forest.words, pairs), "sets").dropDuplicates(["doc_id"])
        links = confirmed_links(pairs, sets, forest.percent).union(groups.select("vertex", "component"))
        groups = connected_components(links, "a", "b", rest)
    named = (classes.select("set_key", F.col("doc_id").alias("vertex")).join(groups, "vertex", "left")
             .select("set_key", F.coalesce("component", "vertex").alias("component")))
    found = F.when(F.col("doc_id").isNotNull(), F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component")), F.col("doc_id")))
    return (signed.join(named, "set_key", "left")
            .select("doc_id", "n_shingles", found.alias("component_id"), found.eqNullSafe(F.col("doc_id")).alias("kept")))


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), Forest(words=3, percent=85))
