"""Groups of nearly equal documents, found with a forest of MinHash orders.

A document is the set of its five-word shingles.  Documents with equal sets are
one from the start.  For the others, sixteen trees each keep eight MinHash values.
Documents that begin with the same two values in a tree form a region; two documents
at the limit share a region in at least one tree, but for about one pair in 500,000.

* Every document is compared with the most central one of its region, the one that
  shares its values with most others.  Copies of a text differ from each other more
  than from the text itself, so this links large groups with one pair per document.
* Then all documents of a region that are not connected yet are compared with each
  other, first by signature, then on their full shingle sets.  Pages that share a
  template are told apart by this, however many they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainwise.llm import frames
from retainwise.llm.components import connected_components
from retainwise.llm.words import NON_SPACE, blocks, mix, sequence_hashes, tokenize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
TREES, DEPTH = 16, 8
LEVELS = (2, 4)
# Share of equal MinHash values below which a pair cannot reach the limit
# (five standard errors under it).
MIN_AGREEMENT = 0.56
# Documents of a region on each side of one comparison; larger regions take several.
SIDE_DOCUMENTS = 2048
# Rows that one task compares at a time, and pairs whose signatures it holds.
TASK_ROWS, TASK_PAIRS = 8192, 1 << 17

_SKETCH = ("struct<size: bigint, low: bigint, high: bigint, signature: binary, "
           "regions: array<struct<k2: bigint, k4: bigint>>>")


def _shingles(texts: pa.Array):
    """For each block of texts: sorted distinct shingle hashes, and where each text's begin."""
    for block in tokenize(texts, NON_SPACE):
        counts = np.diff(block.first)
        runs = sequence_hashes(block.hashes, SHINGLE_WORDS)
        sets = []
        for start, count in zip(block.first, counts, strict=False):
            if count >= SHINGLE_WORDS:
                sets.append(np.unique(runs[start:start + count - SHINGLE_WORDS + 1]))
            else:
                sets.append(sequence_hashes(block.hashes[start:start + count], count) if count
                            else np.zeros(0, np.uint64))
        yield np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


_SEEDS = np.random.default_rng(11).integers(0, 2**63, (2, TREES * DEPTH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sketches(texts: pa.Array) -> pa.Array:
    rows = []
    for shingles, first in _shingles(texts):
        sizes = np.diff(first)
        some = np.flatnonzero(sizes)
        least = np.zeros((len(sizes), TREES * DEPTH), np.uint64)
        low, high = np.zeros((2, len(sizes)), np.uint64)
        if len(some):
            at = first[some]
            for k in range(TREES * DEPTH):
                least[some, k] = np.minimum.reduceat((shingles ^ _SEEDS[0, k]) * _SEEDS[1, k], at)
            low[some] = np.add.reduceat(shingles, at)
            high[some] = np.add.reduceat(mix(shingles), at)
        values = mix(least)
        keys = []
        for level in LEVELS:
            parts = values.reshape(len(sizes), TREES, DEPTH)[:, :, :level]
            total = np.arange(TREES, dtype=np.uint64)[None, :] + np.uint64(level << 8)
            for k in range(level):
                total = mix(total * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
            keys.append(total.view(np.int64).ravel())
        regions = pa.StructArray.from_arrays([pa.array(k) for k in keys], ["k2", "k4"])
        ends = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * TREES)
        signature = pa.array([row.tobytes() for row in values.astype(np.uint8)], pa.binary())
        rows.append(pa.StructArray.from_arrays(
            [pa.array(sizes.astype(np.int64)), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)), signature,
             pa.ListArray.from_arrays(ends, regions)], ["size", "low", "high", "signature", "regions"]))
    if rows:
        return pa.concat_arrays(rows)
    region = pa.struct([(k, pa.int64()) for k in ("k2", "k4")])
    return pa.array([], pa.struct([("size", pa.int64()), ("low", pa.int64()), ("high", pa.int64()),
                                   ("signature", pa.binary()), ("regions", pa.list_(region))]))


def _shingle_sets(texts: pa.Array) -> pa.Array:
    parts = [pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(shingles.view(np.int64)))
             for shingles, first in _shingles(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


def _agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    if not len(left):
        return pa.array([], pa.float64())
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), -1) for x in (left, right))
    return pa.array((a == b).mean(axis=1))


def _column(function, kind: str, *columns: str) -> Column:
    """Apply an Arrow function of one or two columns."""
    if len(columns) == 1:
        @F.arrow_udf(kind)
        def one(values: pa.Array) -> pa.Array:
            return function(values)
        return one(*columns)

    @F.arrow_udf(kind)
    def two(left: pa.Array, right: pa.Array) -> pa.Array:
        return function(left, right)
    return two(*columns)


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _with_centrality(sketches: DataFrame) -> DataFrame:
    """(doc, k2, n2, k4, n4, score) for each tree in which a document's region has company."""
    places = sketches.select("doc", F.inline("regions"))
    shared = places.groupBy("k2").agg(F.count("*").alias("n2")).where("n2 > 1")
    places = places.join(shared, "k2").checkpoint()
    sizes = places.groupBy("k4").agg(F.count("*").alias("n4"))
    places = places.join(sizes, "k4")
    scores = places.groupBy("doc").agg(F.sum("n4").alias("score"))
    return places.join(scores, "doc").checkpoint()


def _centre_pairs(places: DataFrame) -> DataFrame:
    """Every document with the most central one of its region."""
    centres = places.groupBy("k2").agg(F.max(F.struct("score", (-F.col("doc")).alias("minus"))).alias("top"))
    return (places.join(centres, "k2").withColumn("centre", -F.col("top.minus")).where("doc != centre")
            .select(*_ordered("doc", "centre")).distinct())


def _sides(places: DataFrame, groups: DataFrame) -> DataFrame:
    """(task_group, k2, doc, component, side) of all comparisons between unconnected documents.

    A region's guests are the documents outside its centre's component.  They (side 2)
    are compared with the whole region: its centre's component (side 0) and the guests
    (side 1).
    """
    places = (places.select("doc", "k2", "n2", "score").join(groups.withColumnRenamed("node", "doc"), "doc", "left")
              .withColumn("component", F.coalesce("component", "doc")))
    main = places.groupBy("k2").agg(F.max_by("component", F.struct("score", -F.col("doc"))).alias("main"))
    places = places.join(main, "k2").withColumn("guest", F.col("component") != F.col("main"))
    guests = places.where("guest").groupBy("k2").agg(F.count("*").alias("n_guests"))
    places = places.join(guests, "k2")

    def dealt(rows: DataFrame, own: str, own_count: str, other: str, other_count: str, side: Column) -> DataFrame:
        parts = [F.ceil(F.col(c) / SIDE_DOCUMENTS) for c in (own_count, other_count)]
        return (rows.withColumn(own, F.pmod(F.xxhash64("doc"), parts[0]))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), parts[1] - 1)))
                .select(F.xxhash64("k2", "seat", "visit").alias("task_group"), "k2", "doc", "component",
                        side.alias("side")))
    return (dealt(places, "seat", "n2", "visit", "n_guests", F.col("guest").cast("int"))
            .unionByName(dealt(places.where("guest"), "visit", "n_guests", "seat", "n2", F.lit(2))).checkpoint())


def _in_order(rows: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """The rows by group and side; each guest's row, and the first row and number of those to compare it with."""
    rows = rows.take(np.lexsort((np.asarray(rows["side"]), np.asarray(rows["task_group"])))).combine_chunks()
    group, side = np.asarray(rows["task_group"]), np.asarray(rows["side"])
    guests = np.flatnonzero(side == 2)
    first, seats = np.searchsorted(group, group[guests]), np.concatenate([[0], np.cumsum(side < 2)])
    return rows, guests, first, seats[guests] - seats[first]


def _likely(rows: pa.Table) -> pa.Table:
    """The rows whose signature agrees with that of an unconnected document on the other side."""
    rows, guests, first, counts = _in_order(rows)
    doc, component, side, k2 = (np.asarray(rows[c]) for c in ("doc", "component", "side", "k2"))
    signature = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(len(rows), -1)
    trees = np.asarray(rows["trees"].combine_chunks().flatten()).reshape(len(rows), -1)
    found = np.zeros(len(rows), bool)
    for some in blocks(np.concatenate([[0], np.cumsum(counts)]), TASK_PAIRS):
        some = slice(some.start, some.stop)
        n = counts[some]
        a = np.repeat(guests[some], n)
        b = np.arange(n.sum()) + np.repeat(first[some] - (np.cumsum(n) - n), n)
        new = (component[a] != component[b]) & ((side[b] == 0) | (doc[a] < doc[b]))
        a, b = a[new], b[new]
        near = (signature[a] == signature[b]).mean(axis=1) >= MIN_AGREEMENT
        a, b = a[near], b[near]
        # a pair that shares several regions is compared in the first
        here = trees[a, (trees[a] == trees[b]).argmax(axis=1)] == k2[a]
        found[a[here]] = found[b[here]] = True
    return rows.filter(pa.array(found)).select(["task_group", "doc", "component", "side"])


def _linked(rows: pa.Table) -> pa.Table:
    """Pairs (a, b) of similar documents that connect all components with a similar pair."""
    rows, guests, first, counts = _in_order(rows)
    doc, component = np.asarray(rows["doc"]), np.asarray(rows["component"]).copy()
    sets = rows["shingles"].combine_chunks()
    sizes = np.asarray(sets.value_lengths()).astype(np.int64)
    begin = np.concatenate([[0], np.cumsum(sizes)])
    shingles = np.unique(np.asarray(sets.flatten()), return_inverse=True)[1]
    present, links = np.zeros(len(shingles), bool), []
    for guest, low, count in zip(guests.tolist(), first.tolist(), counts.tolist(), strict=True):
        high = low + count
        if (component[low:high] == component[guest]).all():
            continue
        own = shingles[begin[guest]:begin[guest + 1]]
        present[own] = True
        common = np.add.reduceat(present[shingles[begin[low]:begin[high]]], begin[low:high] - begin[low], dtype=np.int64)
        present[own] = False
        near = 100 * common >= MIN_SIMILARITY_PERCENT * (sizes[guest] + sizes[low:high] - common)
        for other in (low + np.flatnonzero(near)).tolist():
            if component[other] != component[guest]:
                links.append((doc[guest], doc[other]))
                component[component == component[other]] = component[guest]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _by_task(rows: DataFrame, n_rows: int) -> DataFrame:
    return rows.groupBy(F.pmod("task_group", F.lit(-(-n_rows // TASK_ROWS) or 1)))


def _further_links(places: DataFrame, groups: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between components of `groups` that hold similar documents."""
    sides = _sides(places, groups)
    signed = sketches.select("doc", "signature", F.transform("regions", lambda r: r["k2"]).alias("trees"))
    likely = _by_task(sides.join(signed, "doc"), sides.count()).applyInArrow(
        _likely, "task_group bigint, doc bigint, component bigint, side int").checkpoint()
    involved = likely.select("doc").distinct().checkpoint()
    sets = _sets_of(involved, texts)
    return _by_task(likely.join(sets, "doc"), likely.count()).applyInArrow(_linked, "a bigint, b bigint").checkpoint()


def _sets_of(docs: DataFrame, texts: DataFrame) -> DataFrame:
    return (texts.join(frames.broadcast_keys(docs), "doc", "left_semi")
            .select("doc", _column(_shingle_sets, "array<bigint>", "text").alias("shingles")).checkpoint())


def _confirmed(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    signed = pairs
    for side in ("a", "b"):
        signed = signed.join(sketches.select(F.col("doc").alias(side), F.col("signature").alias("signature_" + side)), side)
    likely = (signed.withColumn("agreement", _column(_agreement, "double", "signature_a", "signature_b"))
              .where(F.col("agreement") >= MIN_AGREEMENT).select("a", "b").checkpoint())
    involved = likely.select(F.explode(F.array("a", "b")).alias("doc")).distinct().checkpoint()
    sets = _sets_of(involved, texts)
    both = likely
    for side in ("a", "b"):
        both = both.join(sets.select(F.col("doc").alias(side), F.col("shingles").alias("set_" + side)), side)
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (both.withColumn("common", common)
            .where(100 * F.col("common") >= MIN_SIMILARITY_PERCENT
                   * (F.size("set_a") + F.size("set_b") - F.col("common")))
            .select("a", "b").distinct().checkpoint())


def near_duplicates(documents: DataFrame) -> DataFrame:
    """The group of nearly equal documents that each row of (doc_id, text) belongs to.

    Returns doc_id, n_shingles, component_id (the group's smallest doc_id) and
    kept (whether the row's doc_id is that one).  Documents without words or text
    have no shingles and stand alone.  Rows without doc_id do too; they have no
    component and are kept.  Rows that share a doc_id should share their text.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc"), "text")
    sketched = texts.select("doc", _column(_sketches, _SKETCH, "text").alias("s")).select("doc", "s.*").checkpoint()
    sets = ["size", "low", "high"]
    alike = (sketched.where("size > 0 and doc is not null").groupBy(*sets).agg(F.min("doc").alias("first")))
    firsts = sketched.join(alike.select(F.col("first").alias("doc")), "doc", "left_semi").dropDuplicates(["doc"])
    firsts = firsts.select("doc", "signature", "regions").checkpoint()
    places = _with_centrality(firsts)
    links = _confirmed(_centre_pairs(places), firsts, texts)
    groups = connected_components(links)
    further = _further_links(places, groups, firsts, texts)
    if further.count():
        groups = connected_components(links.unionByName(further))
    members = alike.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        *sets, F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("size") > 0, F.coalesce("component", "doc")).otherwise(F.col("doc"))
    return (sketched.select("doc", *sets).join(members, sets, "left")
            .select(F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"), component.alias("component_id"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    frames.ready(spark)
    return near_duplicates(frames.read(spark, data_dir, "documents"))
