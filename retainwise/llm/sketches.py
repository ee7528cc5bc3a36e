"""Fingerprints of document versions that tell how much two versions have in common.

A text's sentences and lines are hashed.  Its fingerprint is an invertible Bloom lookup sketch: every hash is
added to one cell in each of three rows of cells, and a cell keeps only the number and the exclusive-or of its
hashes.  Subtracting the cells of two versions cancels what they share.  A cell left with a single hash gives it
away; taking that hash out of its other cells frees more of them (peeling).  If some hashes can't be freed, larger
sketches are made.  These deal the hashes into shares of bounded size first, so that the work grows with the
length of a text and no sketch becomes large.

Everything here is a DataFrame expression; no Python runs on the data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.llm import frames
from retainwise.operators.ranking import global_rank

# Cells in each of a sketch's three rows: of the fingerprint, and of the sketches tried one after the other.
CELLS = 8
SIZES = (CELLS, 16, 64, 256)
# Hashes of the longer version in one share, on average.
SHARE = 8
# The lowest bits of a hash check the others: a mixture of several hashes is not taken for one.
_CHECK_BITS = 20
_ROW_BITS = 8
# Hashes are dealt into shares by the bits above those that choose their cells.
_DEAL_SHIFT = _CHECK_BITS + 3 * _ROW_BITS

# A part ends at a line break, or at the blank after a sentence.
_PART_END = r"\n|(?<=[.!?])\s+"


def _struct(**fields: Column) -> Column:
    return F.named_struct(*[part for name, value in fields.items() for part in (F.lit(name), value)])


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with `value` computed once."""
    return F.transform(F.array(value), use)[0]


def _check(key: Column) -> Column:
    return F.xxhash64(F.shiftrightunsigned(key, _CHECK_BITS)).bitwiseAND(F.lit((1 << _CHECK_BITS) - 1))


def part_hashes(text: Column) -> Column:
    """The distinct hashes of a text's parts; none for an empty or null text."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), _PART_END), lambda part: part != "")
    high = F.transform(parts, lambda part: F.xxhash64(part).bitwiseAND(F.lit(-1 << _CHECK_BITS)))
    return F.array_distinct(F.transform(high, lambda key: key.bitwiseOR(_check(key))))


def _cell(key: Column, row: int, cells: int) -> Column:
    """The place of a hash's cell within one of the three rows."""
    return F.shiftrightunsigned(key, _CHECK_BITS + row * _ROW_BITS).bitwiseAND(F.lit(cells - 1)).cast("int")


def _placed(key: Column, n: Column, cells: int) -> Column:
    """A hash with its count and its three cells, ready to be mixed into a sketch."""
    return _struct(n=n, key=key, **{f"c{row}": _cell(key, row, cells) for row in range(3)})


def _mix(cells: Column, placed: Column, size: int) -> Column:
    """The cells with each placed hash mixed into its own."""
    def mixed(row: int) -> Column:
        return F.transform(F.slice(cells, row * size + 1, size), lambda cell, at: F.aggregate(
            F.filter(placed, lambda p: p[f"c{row}"] == at), cell,
            lambda old, p: _struct(n=old["n"] + p["n"], key=old["key"].bitwiseXOR(p["key"]))))
    return F.concat(*[mixed(row) for row in range(3)])


def _empty(cells: int) -> Column:
    return F.array_repeat(_struct(n=F.lit(0), key=F.lit(0).cast("long")), 3 * cells)


def sketch(keys: Column, cells: int = CELLS) -> Column:
    """The cells (n, key) of a set of hashes."""
    return _let(F.transform(keys, lambda key: _placed(key, F.lit(1), cells)),
                lambda placed: _mix(_empty(cells), placed, cells))


def subtract(left: Column, right: Column) -> Column:
    """The sketch of what two sketches of equal size don't share: n is 1 for a hash on the left, -1 on the right."""
    return F.zip_with(left, right, lambda a, b: _struct(n=a["n"] - b["n"], key=a["key"].bitwiseXOR(b["key"])))


def peel(difference: Column, cells: int = CELLS) -> Column:
    """(cells, found) of a subtracted sketch: the hashes (n, key) recovered from it, and the cells left over.

    All left-over cells are empty (n and key 0) if every differing hash was recovered.
    """
    def single(cell: Column, at: Column) -> Column:
        first, second, third = (_cell(cell["key"], row, cells) + row * cells for row in range(3))
        own = F.when(at < cells, first).when(at < 2 * cells, second).otherwise(third)
        return (F.abs(cell["n"]) == 1) & (own == at) & (
            _check(cell["key"]) == cell["key"].bitwiseAND(F.lit((1 << _CHECK_BITS) - 1)))

    def free(state: Column) -> Column:
        def take(pure: Column) -> Column:
            rest = _let(F.transform(pure, lambda p: _placed(p["key"], -p["n"], cells)),
                        lambda placed: _mix(state["cells"], placed, cells))
            return _struct(cells=rest, found=F.concat(state["found"], pure), done=F.size(pure) == 0)
        return _let(F.array_distinct(F.filter(state["cells"], single)), take)

    none = F.array().cast("array<struct<n:int,key:bigint>>")
    start = _struct(cells=difference, found=none, done=F.lit(False))
    # every step but the last frees a hash, and a sketch can't give away more hashes than it has cells
    return F.aggregate(F.sequence(F.lit(0), F.lit(3 * cells)), start,
                       lambda state, _: F.when(state["done"], state).otherwise(free(state)))


def _emptied(cells: Column) -> Column:
    return F.forall(cells, lambda cell: (cell["n"] == 0) & (cell["key"] == 0))


def _differing(share: Column, cells: int, last: bool) -> Column:
    """How many hashes only one side of a share holds, or -1 if sketches of this size don't give them all away."""
    def count(peeled: Column) -> Column:
        # hashes that share all their cells even in the last sketch still count there
        left_over = F.aggregate(F.slice(peeled["cells"], 1, cells), F.lit(0), lambda n, cell: n + F.abs(cell["n"]))
        found = F.size(peeled["found"])
        return found + left_over if last else F.when(_emptied(peeled["cells"]), found).otherwise(-1)
    return _let(peel(subtract(sketch(share["left"], cells), sketch(share["right"], cells)), cells), count)


def with_likeness(versions: DataFrame, own: str, others: dict[str, str]) -> DataFrame:
    """`versions` with one more column for each of `others`: how alike its set of hashes is to that in `own`.

    That is the number of shared hashes as a part (0 to 1) of all of both.  `others` maps new columns to columns of
    `part_hashes`.  Two empty sets are alike (1).
    """
    def shares(number: int, other: str) -> Column:
        def dealt(count: Column) -> Column:
            def part(keys: str, share: Column) -> Column:
                return F.filter(keys, lambda key: F.shiftrightunsigned(key, _DEAL_SHIFT) % count == share)
            return F.transform(F.sequence(F.lit(0).cast("long"), count - 1), lambda share: _struct(
                other=F.lit(number), left=part(own, share), right=part(other, share), differing=F.lit(-1)))
        return _let(F.ceil(F.greatest(F.size(own), F.size(other), F.lit(1)) / SHARE), dealt)

    versions = versions.withColumn("shares", F.concat(*[shares(i, c) for i, c in enumerate(others.values())]))
    for cells in SIZES:
        versions = versions.withColumn("shares", F.transform("shares", lambda s: F.when(s["differing"] >= 0, s).otherwise(
            _struct(other=s["other"], left=s["left"], right=s["right"],
                    differing=_differing(s, cells, cells == SIZES[-1])))))

    def alike(number: int, other: str) -> Column:
        differing = F.aggregate("shares", F.lit(0), lambda total, s: total + F.when(
            s["other"] == number, s["differing"]).otherwise(0))
        both = F.size(own) + F.size(other)
        return F.when(both == 0, 1.0).otherwise(_let(differing, lambda d: (both - d) / (both + d)))
    return versions.withColumns({name: alike(i, c) for i, (name, c) in enumerate(others.items())}).drop("shares")


def as_text(cells: Column) -> Column:
    """A sketch as a string: count and hash of every cell in hexadecimal digits."""
    return F.array_join(F.transform(cells, lambda cell: F.concat_ws(":", F.hex(cell["n"]), F.hex(cell["key"]))), " ")


def with_next(documents: DataFrame) -> DataFrame:
    """(doc_id, text, next_text, copies) of every different row of `documents` (doc_id, text).

    The next document has the next larger key; after the last comes the first.  Null texts are empty, null keys come
    first, and different texts with one key follow each other by their hashes.  `copies` counts equal rows.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "mark", F.xxhash64("text"))
    ranks = global_rank(rows.select("doc_id", "mark").distinct(), [F.asc_nulls_first("doc_id"), F.asc("mark")])
    count = ranks.count()
    ranks = frames.broadcast_keys(ranks.select(F.col("doc_id").alias("key"), F.col("mark").alias("key_mark"), "rank"))
    ranked = rows.join(ranks, F.col("doc_id").eqNullSafe(F.col("key")) & (F.col("mark") == F.col("key_mark")))
    placed = ranked.groupBy("rank").agg(F.first("doc_id").alias("doc_id"), F.first("text").alias("text"),
                                        F.count("*").alias("copies"))
    before = F.when(F.col("rank") == 1, count).otherwise(F.col("rank") - 1)
    following = ranked.groupBy(before.alias("rank")).agg(F.first("text").alias("next_text"))
    return placed.join(following, "rank").select("doc_id", "text", "next_text", "copies")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, beside those of an edited version and of the next document.

    In the edited version, the start of the next document replaces the last quarter of the text.
    """
    frames.ready(spark)
    documents = with_next(frames.read(spark, data_dir, "documents").select("doc_id", "text"))
    size = F.length("text")
    quarter = F.floor(size / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), size - quarter), F.substr("next_text", F.lit(1), quarter))
    versions = documents.select(
        "doc_id", "copies", size.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        part_hashes(F.col("text")).alias("own"), part_hashes(edited).alias("edited"),
        part_hashes(F.col("next_text")).alias("next"))
    versions = with_likeness(versions, "own", {"near_edited": "edited", "near_next": "next"})
    return versions.select(
        "doc_id", "n_chars", "edited_sha256", as_text(sketch(F.col("own"))).alias("fingerprint"),
        as_text(sketch(F.col("edited"))).alias("edited_fingerprint"), "near_edited", "near_next",
        F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")).drop("copy")
