"""A Merkle tree over the rows of a table, with a proof for every row.

The leaves of a tree are cut into parts, aligned blocks of leaves.  Each part hashes
its own subtree.  Then parts swap roots as in a butterfly network: in every round,
each part gets one root from every other subtree of its run and hashes the parent
itself, as all parts below that parent do.  So after the last round each part holds
the root and the upper end of all its proofs, and nothing has to be passed down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotrope.llm.row_numbers import number_rows
from heliotrope.session import run_dir, write_table

FANOUT = 2
PART_LEVELS = 12  # a part has FANOUT ** PART_LEVELS leaves
PROOF = "array<struct<before:string,after:string>>"
_PROOFS = pa.list_(pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))


def row_digest(*columns: Column) -> Column:
    """SHA-256 of values as text: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the digests beside its path lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def subtree(leaves: list[str], fanout: int, levels: int | None) -> list[list[str]]:
    """Nodes of every level from ``leaves`` up, for ``levels`` levels or until one node is left."""
    rows = [leaves]
    while len(rows) <= levels if levels is not None else len(rows[-1]) > 1:
        low = rows[-1]
        rows.append([hashlib.sha256("".join(low[i:i + fanout]).encode()).hexdigest() for i in range(0, len(low), fanout)])
    return rows


def _levels(parts: int, part_levels: int) -> int | None:
    """A tree of one part ends where one node is left; parts of a larger tree all have the same height."""
    return part_levels if parts > 1 else None


def _part_roots(fanout: int, part_levels: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = [subtree(leaves.as_py(), fanout, _levels(parts.as_py(), part_levels))[-1][0]
                     for leaves, parts in zip(batch["leaves"], batch["parts"])]
            yield pa.RecordBatch.from_arrays([batch["tree"], batch["part"], batch["parts"], pa.array(roots, pa.string())],
                                             names=["tree", "part", "parts", "root"])
    return run


def _proofs(fanout: int, part_levels: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                leaves, upper = batch["leaves"][i].as_py(), batch["upper"][i].as_py()
                rows = subtree(leaves, fanout, _levels(batch["parts"][i].as_py(), part_levels))[:-1]
                beside = []  # by level, what stands before and after each node in its run
                for nodes in rows:
                    runs = [nodes[k - k % fanout:k - k % fanout + fanout] for k in range(len(nodes))]
                    beside.append([{"before": "".join(r[:k % fanout]), "after": "".join(r[k % fanout + 1:])} for k, r in enumerate(runs)])
                proofs = [[level[k // fanout ** j] for j, level in enumerate(beside)] + upper for k in range(len(leaves))]
                one = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays([one["rows"], one["roots"], pa.array([proofs], _PROOFS)], names=["rows", "roots", "proofs"])
    return run


def swap_roots(parts: DataFrame, fanout: int, folder: str) -> DataFrame:
    """``parts`` (tree, part, parts, root) with the root of the whole tree and ``upper``, the proof of the part's own root.

    Each round is written below ``folder``; rounds grow with the logarithm of the number of parts."""
    state = parts.withColumn("upper", F.array().cast(PROOF))
    most = parts.agg(F.max("parts")).first()[0] or 0
    span = 1
    while span < most:
        part, size = F.col("part"), F.col("parts")
        start = part - part % (span * fanout) + F.col("digit") * span
        asks = state.withColumn("digit", F.explode(F.sequence(F.lit(0), F.lit(fanout - 1)))).withColumn("start", start).filter("start < parts")
        # Every part asks another one, also if the last subtree has fewer parts than the others.
        asks = asks.withColumn("giver", F.col("start") + part % F.least(F.lit(span), size - F.col("start")))
        given = state.select("tree", F.col("part").alias("giver"), F.col("root").alias("node"))
        run = asks.join(given, ["tree", "giver"]).groupBy("tree", "part", "parts", "root", "upper").agg(
            F.array_sort(F.collect_list(F.struct("digit", "node"))).alias("run"))
        own = F.floor(part / span) % fanout
        run = run.withColumns({
            "before": F.array_join(F.filter("run", lambda x: x["digit"] < own)["node"], ""),
            "after": F.array_join(F.filter("run", lambda x: x["digit"] > own)["node"], "")})
        grows = size > span
        state = write_table(run.select(
            "tree", "part", "parts",
            F.when(grows, F.sha2(F.concat("before", "root", "after"), 256)).otherwise(F.col("root")).alias("root"),
            F.when(grows, F.concat("upper", F.array(F.struct("before", "after")))).otherwise(F.col("upper")).alias("upper")),
            f"{folder}/round-{span}")
        span *= fanout
    return state


def tree_key(value: Column) -> Column:
    """A text for every value, null included, that sorts as the values' texts do: null first, then by bytes."""
    return F.when(value.isNotNull(), F.concat(F.lit("="), value.cast("string"))).otherwise("")


def _grow(rows: DataFrame, tree: Column, leaf: str, order: list[str], fanout: int, part_levels: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """The parts of all trees (tree, part, rows), and what they know after the last round (tree, part, parts, root, upper)."""
    kept = write_table(rows.select(
        tree_key(tree).alias("tree"), F.struct(*[F.col(f"`{c}`").alias(f"o{i}") for i, c in enumerate([*order, leaf])]).alias("order"),
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")), f"{folder}/leaves")
    placed = number_rows(kept, [F.col("tree"), F.col("order")], f"{folder}/ordered", ("tree",))
    parts = placed.withColumn("part", F.floor(F.col("place") / fanout ** part_levels)).groupBy("tree", "part").agg(
        F.array_sort(F.collect_list(F.struct("place", "row")), lambda a, b: (a["place"] - b["place"]).cast("int"))["row"].alias("rows"))
    parts = write_table(parts, f"{folder}/parts")
    counts = parts.groupBy("tree").agg(F.count("*").alias("parts"))
    roots = parts.select("tree", "part", F.col("rows")[leaf].alias("leaves")).join(counts, "tree").mapInArrow(
        _part_roots(fanout, part_levels), "tree string, part long, parts long, root string")
    return parts, swap_roots(write_table(roots, f"{folder}/roots"), fanout, folder)


def _prove(parts: DataFrame, known: DataFrame, leaf: str, roots: list[str], fanout: int, part_levels: int) -> DataFrame:
    """The rows of all ``parts`` with the columns ``roots`` of ``known`` and their proofs."""
    both = parts.join(known, ["tree", "part"]).select(
        "rows", F.struct(*roots).alias("roots"), F.col("rows")[leaf].alias("leaves"), "parts", "upper")
    shape = both.select("rows", "roots", F.lit(None).cast(f"array<{PROOF}>").alias("proofs")).schema
    proven = both.mapInArrow(_proofs(fanout, part_levels), shape)
    return proven.select("roots", F.explode(F.arrays_zip("rows", "proofs")).alias("x")).select(
        "x.rows.*", "roots.*", F.col("x.proofs").alias("proof"))


def manifest(rows: DataFrame, leaf: str, order: list[str], group: str, fanout: int = FANOUT, part_levels: int = PART_LEVELS) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``.

    Each value of the column ``group`` has a tree, whose root is ``subroot``; a tree over all subroots, in the order of
    the groups as text, has the root ``root``.  The column ``leaf`` holds digests as hexadecimal text.  Leaves stand by
    the columns ``order``, nulls first, then by digest.  Every ``fanout`` nodes in a row, fewer at the end, are hashed
    as one text until one node is left; a lone leaf is the root.  ``proof`` has, level by level, the digests before and
    after the node in its run; ``fold`` leads from them to ``root``.

    A null group is a group, the first.  Repeated rows are leaves of their own, columns called ``subroot``, ``root`` or
    ``proof`` are replaced, and an empty table gives an empty one.
    """
    folder = run_dir(rows.sparkSession, "manifest")
    rows = rows.drop("subroot", "root", "proof")
    parts, known = _grow(rows, F.col(f"`{group}`"), leaf, order, fanout, part_levels, f"{folder}/groups")
    subroots = known.select(F.col("tree").alias("name"), F.col("root").alias("subroot")).distinct()
    top = _prove(*_grow(subroots, F.lit(None), "subroot", ["name"], fanout, part_levels, f"{folder}/top"), "subroot", ["root"], fanout, part_levels)
    known = known.drop("root").join(top.withColumnRenamed("name", "tree"), "tree").withColumn("upper", F.concat("upper", "proof"))
    return _prove(parts, known, leaf, ["subroot", "root"], fanout, part_levels)
