"""Jaccard self-join of texts on word shingles, with signature trees.

Two texts link when their sets of distinct word shingles overlap by at least
``percent`` of their union.  The join is exact, up to 64-bit hash collisions:

1. One pass hashes each text into its shingle set.  Equal sets become one
   node.  A set is cut into hash ranges, more of them than two linked sets
   can have differing shingles, so linked sets have equal ranges in common.
   The hash of each range is a key.  A set that shares fewer of its keys with
   others than it must share with a partner has none, and drops out.
2. The sets that remain are the leaves of signature trees;
   a tree is named by the smallest shared key.  Nodes hold up to about
   ``NODE_SHINGLES`` shingles, with the range of their sizes and components.
3. Links within nodes, then among one set per component and node, give first
   components.  Only sets that share a key with another component go on.  Trees
   that share enough such keys are traversed pairwise.  A pair of nodes is dropped if
   its sizes can't link, it lies in one component, or the OR-combined bitmaps of
   the two bound their overlap too low.  For the rest, a few bits for each shingle
   tell which sets differ too much.  Shingles move only for the sets that are left.
   Inside a task, bitmaps of ever smaller nodes do the same before two sets are compared.
   Pairs go in turns, so what moves at once is bounded by the size of all sets.

Thus a large group of near copies costs no comparison of all its pairs, and
no group has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliotrope.llm import text_arrays as ta
from heliotrope.llm.components import components
from heliotrope.session import drop_tables, run_dir, short_lived_shuffles, write_table

NODE_SHINGLES = 1 << 17
LEAF_SETS = 16
BITMAP_BITS = 1024
_BAND_GROWTH = 1.5
_MOST_FILTER_BITS = 27
_SPARE_RANGES = 2
_SPARE_SHARE = 0.2  # more spare ranges: more keys, but fewer sets that share enough of them by chance


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice of texts: all distinct shingle hashes, sorted within each
    text, and the offsets of the texts."""
    for lo, hi, data, offsets in ta.slices(texts):
        starts, ends, text = ta.word_spans(data, offsets)
        hashes = ta.word_hashes(data, starts, ends, lower=True)
        shingles, at = ta.window_hashes(hashes, text, words)
        owner = text[at]
        n_words = np.bincount(text, minlength=hi - lo)
        for size in range(1, words):  # texts shorter than one shingle
            whole, at = ta.window_hashes(hashes, text, size)
            short = n_words[text[at]] == size
            shingles = np.concatenate([shingles, ta.mix(whole[short] + np.uint64(size))])
            owner = np.concatenate([owner, text[at][short]])
        order = np.argsort(owner, kind="stable")
        shingles, owner = shingles[order], owner[order]
        cuts = np.searchsorted(owner, np.arange(hi - lo + 1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            shingles[a:b].sort()
        fresh = np.ones(len(shingles), bool)
        fresh[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
        yield shingles[fresh], np.searchsorted(owner[fresh], np.arange(hi - lo + 1))


def _bands(percent: int, up_to: int) -> tuple[np.ndarray, np.ndarray]:
    """First size of each size band, and its number of hash ranges: more than
    the shingles in which two linked sets can differ if the smaller is in it."""
    growth = max(_BAND_GROWTH, 100 / percent * 1.01)
    first = [1]
    while first[-1] <= up_to:
        first.append(max(first[-1] + 1, int(first[-1] * growth)))
    most = np.array(first[1:] + [int(first[-1] * growth)]) - 1
    differ = most * (100 - percent) // percent
    return np.array(first), differ + 1 + _SPARE_RANGES + (differ * _SPARE_SHARE).astype(np.int64)


def range_keys(shingles: np.ndarray, cuts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the hash ranges of every set, the set each belongs to, and for
    even and odd size bands how many of a set's keys there a linked set must
    have too.

    A set takes part in its own size band and in that of its smallest possible
    partner, which is the same or the one before; the lowest bit of a key tells
    an odd band.  Every differing shingle spoils one range at most, so the others
    are equal.  A set with so many empty ranges that this promises no equal
    range with shingles also gets keys for its empty ranges.  A partner with more
    full ranges has none of those, so one key in common is all such a set must have.
    """
    sizes = np.diff(cuts)
    first, ranges = _bands(percent, int(sizes.max(initial=1)))
    own = np.searchsorted(first, sizes, "right") - 1
    lower = np.searchsorted(first, np.maximum(1, -(-percent * sizes // 100)), "right") - 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    spread = ta.mix(shingles + np.uint64(1))
    differ = sizes * (100 - percent) // percent
    keys, owners, needs = [], [], np.zeros((2, len(sizes)), np.int64)
    for band, use in ((own, sizes > 0), (lower, (sizes > 0) & (lower != own))):
        took = use[owner]
        if not took.any():
            continue
        who, value = owner[took], spread[took]
        label = band[who]
        part = ((shingles[took] >> np.uint64(32)) * ranges[label].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        start = np.flatnonzero(np.r_[True, (who[1:] != who[:-1]) | (part[1:] != part[:-1])])
        tag = (label[start].astype(np.uint64) << np.uint64(40)) + part[start].astype(np.uint64)
        odd = (band & 1).astype(np.uint64)
        keys.append(ta.mix(np.add.reduceat(value, start) ^ ta.mix(tag)) & ~np.uint64(1) | odd[who[start]])
        owners.append(who[start])
        full = np.bincount(who[start], minlength=len(sizes))
        needs[band[use] & 1, np.flatnonzero(use)] = np.maximum(full - differ, 1)[use]
        for i in np.flatnonzero(use & (full <= differ)):
            empty = np.setdiff1d(np.arange(ranges[band[i]]), part[start][who[start] == i])
            keys.append(ta.mix((np.uint64(band[i]) << np.uint64(40)) + empty.astype(np.uint64)) & ~np.uint64(1) | odd[i])
            owners.append(np.full(len(empty), i))
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), needs
    return np.concatenate(keys), np.concatenate(owners), needs


def _set_ids(shingles: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    total = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(ta.mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), out=total[1:])
    return ta.mix(total[cuts[1:]] - total[cuts[:-1]] + np.diff(cuts).astype(np.uint64)).view(np.int64)


def _signatures(words: int, percent: int):
    def run(batches):
        for batch in batches:
            done = 0
            for shingles, cuts in shingle_sets(batch["text"], words):
                m = len(cuts) - 1
                yield pa.RecordBatch.from_arrays([
                    batch["doc"].slice(done, m), batch["row"].slice(done, m), pa.array(np.diff(cuts)),
                    pa.array(_set_ids(shingles, cuts)), *map(pa.array, range_keys(shingles, cuts, percent)[2])],
                    names=["doc", "row", "n", "set_id", "need_even", "need_odd"])
                done += m
    return run


def _range_keys(words: int, percent: int):
    """Keys of every set; copies within a slice of texts give theirs once."""
    def run(batches):
        for batch in batches:
            for shingles, cuts in shingle_sets(batch["text"], words):
                ids = _set_ids(shingles, cuts)
                keys, owner, _ = range_keys(shingles, cuts, percent)
                first = np.zeros(len(ids), bool)
                first[np.unique(ids, return_index=True)[1]] = True
                keep = first[owner]
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[keep].view(np.int64)), pa.array(ids[owner[keep]])], names=["key", "set_id"])
    return run


def _shared(postings: DataFrame) -> DataFrame:
    """The postings of keys that at least two different sets have."""
    keys = postings.groupBy("key").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).filter("a != b").select("key")
    return postings.join(keys, "key")


def _full_sets(words: int):
    def run(batches):
        for batch in batches:
            done = 0
            for shingles, cuts in shingle_sets(batch["text"], words):
                m = len(cuts) - 1
                yield pa.RecordBatch.from_arrays([
                    batch["set_id"].slice(done, m), pa.array(np.diff(cuts)),
                    pa.array([shingles[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                    names=["set_id", "n", "shingles"])
                done += m
    return run


class _Node:
    """Sets of one tree node in a task, in order of size."""

    def __init__(self, members: list[dict]):
        sets = [np.frombuffer(m["shingles"], np.uint64) for m in members]
        order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
        self.sets = [sets[i] for i in order]
        self.ids = np.array([members[i]["set_id"] for i in order], np.int64)
        self.component = np.array([members[i]["component"] for i in order], np.int64)
        self.size = np.array([len(s) for s in self.sets])
        self.bits = np.zeros((len(sets), BITMAP_BITS), np.float32)
        for row, s in zip(self.bits, self.sets):
            row[(ta.mix(s) % np.uint64(BITMAP_BITS)).astype(np.int64)] = 1
        # Shingles that fall on a bit already set: what a bitmap can't show.
        self.hidden = self.size - self.bits.sum(1).astype(np.int64)

    def parts(self) -> Iterator[tuple[slice, np.ndarray, int]]:
        for lo in range(0, len(self.sets), LEAF_SETS):
            at = slice(lo, lo + LEAF_SETS)
            yield at, self.bits[at].max(0), int(self.hidden[at].max())


def traverse(left: _Node, right: _Node, percent: int) -> list[tuple[int, int]]:
    """Links that join different components of two nodes (or of one with itself)."""
    links = []
    same = left is right
    right_parts = list(right.parts())
    for i, or_a, hidden_a in left.parts():
        for j, or_b, hidden_b in right_parts:
            if same and j.start < i.start:
                continue
            small = int(left.size[i][0] + right.size[j][0])
            most = min(or_a @ or_b + min(hidden_a, hidden_b), left.size[i][-1], right.size[j][-1])
            if most * (100 + percent) < percent * small:
                continue
            overlap = left.bits[i] @ right.bits[j].T + np.minimum(left.hidden[i][:, None], right.hidden[j])
            total = left.size[i][:, None] + right.size[j]
            overlap = np.minimum(overlap, np.minimum(left.size[i][:, None], right.size[j]))
            for a, b in zip(*np.nonzero(overlap * (100 + percent) >= percent * total)):
                a, b = a + i.start, b + j.start
                one, two = left.component[a], right.component[b]
                if one == two:
                    continue
                both = len(np.intersect1d(left.sets[a], right.sets[b], assume_unique=True))
                if 100 * both >= percent * (left.size[a] + right.size[b] - both):
                    links.append((int(left.ids[a]), int(right.ids[b])))
                    for node in {id(left): left, id(right): right}.values():
                        node.component[node.component == two] = one
    return links


def _link_within(percent: int):
    """Each set of a node with one set of its component: links to learn, and
    the sets that stand for their component."""
    def run(batches):
        for batch in batches:
            for members in batch["members"]:
                node = _Node(members.as_py())
                traverse(node, node, percent)
                _, stands = np.unique(node.component, return_index=True)
                rep = dict(zip(node.component[stands].tolist(), node.ids[stands].tolist()))
                yield pa.RecordBatch.from_arrays([
                    pa.array(node.ids), pa.array([rep[c] for c in node.component.tolist()], pa.int64())],
                    names=["u", "v"])
    return run


def odd_bits(shingles: np.ndarray) -> np.ndarray:
    """A bit for each of at least four times as many slots as shingles: whether an odd number falls there.

    Two sets differ by at least as many shingles as such bits.  Both halves of the bits, combined by XOR, are those for half the slots."""
    slots = _slots(len(shingles))
    at = (ta.mix(shingles) & np.uint64(slots - 1)).astype(np.int64)
    return np.packbits((np.bincount(at, minlength=slots) & 1).astype(np.uint8)).view(np.uint64)


def _slots(size: int) -> int:
    return 1 << max(6, (4 * int(size) - 1).bit_length())


def _folded(bits: np.ndarray, words: int) -> np.ndarray:
    while bits.shape[-1] > words:
        half = bits.shape[-1] // 2
        bits = bits[..., :half] ^ bits[..., half:]
    return bits


class _OddBits:
    """The odd bits of all sets of a node, in groups of equally many slots."""

    def __init__(self, row: dict):
        self.ids, self.component, self.size = (row[c].values.to_numpy(zero_copy_only=False) for c in ("ids", "components", "sizes"))
        words = np.array([_slots(n) // 64 for n in self.size])
        bits, ends = np.frombuffer(row["odd"].as_py(), np.uint64), np.cumsum(words)
        self.groups = [(at, np.stack([bits[ends[i] - w:ends[i]] for i in at])) for w in np.unique(words) for at in [np.flatnonzero(words == w)]]


def near_sets(left: _OddBits, right: _OddBits, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which sets of either node may link with one of another component in the other node."""
    use, o_use = np.zeros(len(left.ids), bool), np.zeros(len(right.ids), bool)
    for at, bits in left.groups:
        for o_at, o_bits in right.groups:
            low, high = left.size[at], right.size[o_at]
            if 100 * low.max() < percent * high.min() or 100 * high.max() < percent * low.min():
                continue
            words = min(bits.shape[1], o_bits.shape[1])
            ours, theirs = _folded(bits, words), _folded(o_bits, words)
            for i, one in zip(at, ours):
                other = left.component[i] != right.component[o_at]
                if other.any():
                    differ = np.bitwise_count(theirs ^ one).sum(1, dtype=np.int64)
                    near = other & ((100 + percent) * differ <= (100 - percent) * (left.size[i] + right.size[o_at]))
                    use[i] |= near.any()
                    o_use[o_at] |= near
    return use, o_use


def _near_sets(percent: int):
    def run(batches):
        for batch in batches:
            found = {c: [] for c in ("node", "o_node", "use", "o_use", "moved")}
            for node, o_node, a, b in zip(*[batch[c] for c in ("node", "o_node", "odd", "o_odd")]):
                left, right = _OddBits(a), _OddBits(b)
                use, o_use = near_sets(left, right, percent)
                if use.any():
                    for c, value in zip(found, (node.as_py(), o_node.as_py(), left.ids[use], right.ids[o_use], 8 * int(left.size[use].sum()))):
                        found[c].append(value)
            yield pa.RecordBatch.from_arrays([
                *[pa.array(found[c], pa.int64()) for c in ("node", "o_node")],
                *[pa.array(found[c], pa.list_(pa.int64())) for c in ("use", "o_use")], pa.array(found["moved"], pa.int64())], names=list(found))
    return run


def _in_turns(pairs: DataFrame, most: int, path: str, step) -> DataFrame:
    """``step`` over all ``pairs`` of nodes, written to ``path`` in turns that move about ``most`` bytes each."""
    turns = 1 + (pairs.agg(F.sum("moved")).first()[0] or 0) // most
    for turn in range(turns):
        write_table(step(pairs.filter(F.pmod(F.xxhash64("node", "o_node"), F.lit(turns)) == turn)), path, "append")
    return pairs.sparkSession.read.parquet(path)


def _sketch(batches):
    """For each node, the OR of its sets' bitmaps, and how many shingles of a set
    it can't show, at full and at half size; and the odd bits of every set."""
    for batch in batches:
        for node, members in zip(batch["node"], batch["members"]):
            members = members.as_py()
            sets = [np.frombuffer(m["shingles"], np.uint64) for m in members]
            bits = np.zeros(1 << max(8, int(4 * max(map(len, sets))).bit_length()), bool)
            hidden = half = 0
            for s in sets:
                at = (ta.mix(s) % np.uint64(len(bits))).astype(np.int64)
                bits[at] = True
                hidden = max(hidden, len(s) - len(np.unique(at)))
                half = max(half, len(s) - len(np.unique(at % (len(bits) // 2))))
            yield pa.RecordBatch.from_pydict({
                "node": [node.as_py()], "bits": [np.packbits(bits).tobytes()], "hidden": [hidden], "half": [half],
                "ids": [[m["set_id"] for m in members]], "components": [[m["component"] for m in members]],
                "sizes": [[len(s) for s in sets]], "odd": [b"".join(odd_bits(s).tobytes() for s in sets)]})


def largest_overlap(one: dict, two: dict) -> int:
    """A bound on the shingles that a set of one node shares with a set of another, by their sketches."""
    if len(one["bits"]) < len(two["bits"]):
        one, two = two, one
    a, b = np.frombuffer(one["bits"], np.uint8), np.frombuffer(two["bits"], np.uint8)
    hidden = one["hidden"]
    if len(a) == 2 * len(b):
        a, hidden = a[:len(b)] | a[len(b):], one["half"]
    elif len(a) > len(b):
        return 1 << 62
    return int(np.bitwise_count(a & b).sum()) + min(hidden, two["hidden"])


def _may_link(percent: int):
    def run(batches):
        for batch in batches:
            keep = [(100 + percent) * largest_overlap(a, b) >= percent * (low + o_low) for a, b, low, o_low in zip(
                *[batch[c].to_pylist() for c in ("sketch", "o_sketch", "low", "o_low")])]
            yield batch.select(["node", "o_node", "w", "o_w"]).filter(pa.array(keep, pa.bool_()))
    return run


def _link_between(percent: int):
    def run(batches):
        for batch in batches:
            for a, b in zip(batch["members"], batch["others"]):
                links = traverse(_Node(a.as_py()), _Node(b.as_py()), percent)
                yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in links], pa.int64()),
                                                  pa.array([y for _, y in links], pa.int64())], names=["u", "v"])
    return run


def _placed(leaves: DataFrame) -> DataFrame:
    """The node of every leaf (set_id, n, tree, component); nodes hold about ``NODE_SHINGLES``.

    Components that fill a good part of a node get nodes of their own, and small ones
    stay in one piece.  So bitmaps of nodes stay sparse, and most pairs of nodes drop out unread."""
    weight = leaves.groupBy("tree", "component").agg(F.sum("n").alias("w")).withColumn("mixed", F.col("w") < NODE_SHINGLES // 8).withColumn(
        "of", F.when(F.col("mixed"), 0).otherwise(F.col("component")))
    nodes = weight.groupBy("tree", "of", "mixed").agg(F.ceil(F.sum("w") / NODE_SHINGLES).alias("parts"))
    places = weight.drop("w").join(nodes, ["tree", "of", "mixed"])
    by = F.when(F.col("mixed"), F.col("component")).otherwise(F.col("set_id"))
    return leaves.join(places, ["tree", "component"]).withColumn(
        "node", F.xxhash64("tree", "of", "mixed", F.pmod(F.xxhash64(by), F.greatest("parts", F.lit(1))))).select(
        "node", "tree", "component", "set_id", "n")


def _nodes(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Nodes with their sets.  Only here do shingles move."""
    return placed.join(sets.select("set_id", "shingles"), "set_id").groupBy("node", "tree").agg(
        F.min("n").alias("low"), F.max("n").alias("high"),
        F.min("component").alias("c_low"), F.max("component").alias("c_high"), F.sum("n").alias("w"),
        F.collect_list(F.struct("set_id", "component", "shingles")).alias("members"))


def _only_rows(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """Nearly only the ``texts`` whose ``row`` is in ``rows``, without moving any.

    A bitmap of hashed rows is sent to all tasks.  It takes 16 MB at most; beyond that it lets more texts pass."""
    bits = 1 << min(_MOST_FILTER_BITS, max(15, (rows.count() * 16).bit_length()))
    slot = F.pmod("row", F.lit(bits)) + 1
    bitmaps = rows.select(F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("at")).groupBy("bucket").agg(
        F.bitmap_construct_agg("at").alias("bitmap"))
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bitmap", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return texts.withColumn("bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bitmaps), "bucket").filter(
        F.call_function("shiftright", byte, (at % 8).cast("int")).bitwiseAND(1) == 1).select(texts.columns)


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                       percent: int = 90, folder: str | None = None, keep_row: bool = False) -> DataFrame:
    """(``id_col``, n_shingles, component_id) for every row of ``docs``.

    Words are split at white space, with A to Z in lower case.  A text of
    fewer words than a shingle has its whole sequence as its only one; a text
    that is null or has no words has size 0 and links with nothing.  The
    component is named by its smallest id.  Rows may repeat and ids may be
    null: a null id is never the name of a component unless all are null.
    Other columns of ``docs`` are ignored.
    """
    folder = folder or run_dir(docs.sparkSession, "jaccard")
    with short_lived_shuffles(docs.sparkSession):
        signed, named = _named_components(docs, id_col, text_col, words, percent, folder)
    extra = ["row"] if keep_row else []
    return signed.select("doc", "n", "set_id", *extra).join(named, "set_id", "left").select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.coalesce("component_id", "doc")).otherwise(F.col("doc")).alias("component_id"), *extra)


def _named_components(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Every row (doc, row, n, set_id), and the component_id of the sets that have one."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).withColumn(
        "row", F.xxhash64("doc", "text"))
    signed = write_table(
        texts.mapInArrow(_signatures(words, percent),
                         "doc long, row long, n long, set_id long, need_even long, need_odd long"), f"{folder}/signatures")
    one = signed.filter("n > 0").groupBy("set_id").agg(*[F.min(c).alias(c) for c in ("row", "n", "need_even", "need_odd")])

    keyed = texts.select("text").mapInArrow(_range_keys(words, percent), "key long, set_id long")
    keyed = write_table(_shared(keyed.repartition("key")).distinct(), f"{folder}/keys")  # one exchange serves all
    odd = F.col("key").bitwiseAND(1).alias("odd")
    enough = keyed.groupBy("set_id", odd).count().join(one, "set_id").filter(
        F.col("count") >= F.when(F.col("odd") == 1, F.col("need_odd")).otherwise(F.col("need_even"))).select("set_id", "odd")
    postings = write_table(_shared(keyed.select("key", "set_id", odd).join(enough, ["set_id", "odd"]).select("key", "set_id")),
                           f"{folder}/postings")

    drop_tables(spark, f"{folder}/keys")

    # The shingles of the sets that remain, from one text of each.
    trees = postings.groupBy("set_id").agg(F.min("key").alias("tree"))
    one = write_table(one.join(trees, "set_id"), f"{folder}/trees")
    start = one.select("set_id", "tree", "n", F.col("set_id").alias("component"))
    sets = write_table(
        _only_rows(texts, one.select("row")).join(one.select("set_id", "row"), "row").select("set_id", "text")
        .dropDuplicates(["set_id"]).mapInArrow(_full_sets(words), "set_id long, n long, shingles binary"),
        f"{folder}/sets")

    placed = write_table(_placed(start), f"{folder}/places")
    first = write_table(_nodes(placed, sets).select("members").mapInArrow(_link_within(percent), "u long, v long"),
                        f"{folder}/links-within")
    # In a tree of several nodes, sets that stand for their components meet once more.
    large = placed.groupBy("tree").agg(F.min("node").alias("a"), F.max("node").alias("b")).filter("a != b").select("tree")
    stands = start.join(large, "tree", "left_semi").join(first.select(F.col("v").alias("set_id")).distinct(), "set_id", "left_semi")
    second = write_table(_nodes(_placed(stands), sets).select("members").mapInArrow(_link_within(percent), "u long, v long"),
                         f"{folder}/links-among")
    known = components(first.union(second), f"{folder}/known")

    # What is left to link has a key in common with a set of another component.
    placed = postings.join(known.withColumnRenamed("node", "set_id"), "set_id", "left").join(one.drop("row"), "set_id").select(
        "key", "set_id", "tree", "n", F.coalesce("component", "set_id").alias("component"),
        F.when(F.col("key").bitwiseAND(1) == 1, F.col("need_odd")).otherwise(F.col("need_even")).alias("need"))
    between = placed.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a != b").select("key")
    placed = write_table(placed.join(between, "key"), f"{folder}/placed")
    drop_tables(spark, f"{folder}/postings")
    nodes = write_table(_nodes(_placed(placed.select("set_id", "tree", "n", "component").distinct()), sets), f"{folder}/nodes")
    drop_tables(spark, f"{folder}/sets")
    sketches = write_table(nodes.select("node", "members").mapInArrow(
        _sketch, "node long, bits binary, hidden long, half long, ids array<long>, components array<long>, sizes array<long>, odd binary"),
        f"{folder}/sketches")
    head = nodes.select("node", "tree", "low", "high", "c_low", "c_high", "w").join(
        sketches.select("node", F.struct("bits", "hidden", "half").alias("sketch")), "node")
    # Linked sets have a number of keys in common, and so have their trees.  A tree that was one node is done with itself.
    met = placed.groupBy("key", "tree").agg(F.min("need").alias("need"))
    pairs = met.join(met.select("key", F.col("tree").alias("other"), F.col("need").alias("o_need")), "key").filter("tree < other").groupBy(
        "tree", "other", F.col("key").bitwiseAND(1)).agg(
        F.count("*").alias("common"), F.greatest(F.min("need"), F.min("o_need")).alias("need")).filter("common >= need")
    pairs = pairs.select("tree", "other").union(met.join(large, "tree", "left_semi").select("tree", "tree")).distinct()
    other = head.select(*[F.col(c).alias(f"o_{c}") for c in head.columns])
    pairs = pairs.join(head, "tree").join(other, F.col("other") == F.col("o_tree")).filter(
        (F.col("tree") != F.col("other")) | (F.col("node") <= F.col("o_node"))).filter(
        (F.col("high") * 100 >= F.col("o_low") * percent) & (F.col("o_high") * 100 >= F.col("low") * percent)
        & (F.least("c_low", "o_c_low") != F.greatest("c_high", "o_c_high"))).select(
            "node", "o_node", "sketch", "o_sketch", "low", "o_low", "w", "o_w")
    pairs = pairs.mapInArrow(_may_link(percent), "node long, o_node long, w long, o_w long")
    # The lighter node of a pair moves to the heavier one, first with at most a byte for each shingle.
    moves = F.col("w") <= F.col("o_w")
    pairs = write_table(pairs.select(F.when(moves, F.col("node")).otherwise(F.col("o_node")).alias("node"),
                                     F.when(moves, F.col("o_node")).otherwise(F.col("node")).alias("o_node"),
                                     F.least("w", "o_w").alias("moved")), f"{folder}/pairs")
    most = 16 * (nodes.agg(F.sum("w")).first()[0] or 1)  # twice the bytes of all shingles
    odd = sketches.select("node", F.struct("ids", "components", "sizes", "odd").alias("odd"))
    near = _in_turns(pairs, most, f"{folder}/near", lambda some: some.join(odd, "node").join(
        odd.select(F.col("node").alias("o_node"), F.col("odd").alias("o_odd")), "o_node").select("node", "o_node", "odd", "o_odd").mapInArrow(
            _near_sets(percent), "node long, o_node long, use array<long>, o_use array<long>, moved long"))

    def used(members: str, ids: str):
        return F.filter(members, lambda m: F.array_contains(ids, m["set_id"])).alias(members)

    def links(some: DataFrame) -> DataFrame:
        left = nodes.select("node", "members").join(some.select("node").distinct(), "node", "left_semi")
        right = nodes.select(F.col("node").alias("o_node"), F.col("members").alias("others")).join(
            some.select("o_node").distinct(), "o_node", "left_semi")
        return some.join(left, "node").select("o_node", "o_use", used("members", "use")).join(right, "o_node").select(
            "members", used("others", "o_use")).mapInArrow(_link_between(percent), "u long, v long")

    last = _in_turns(near, most, f"{folder}/links-between", links)
    linked = components(first.union(second).union(last), f"{folder}/components").withColumnRenamed("node", "set_id")
    drop_tables(spark, *[f"{folder}/{name}" for name in (
        "trees", "places", "links-within", "links-among", "links-between", "known", "placed", "nodes", "sketches", "pairs", "near")])

    # Name components by their smallest document.
    sized = signed.filter("n > 0").groupBy("set_id").agg(F.min("doc").alias("low"), F.count("*").alias("copies"))
    grouped = sized.join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    names = grouped.join(linked.select("component").distinct().withColumn("_l", F.lit(True)), "component", "left")
    alone = names.filter("_l is null and copies > 1").select("set_id", F.col("low").alias("component_id"))
    joined = names.filter("_l")
    joined = joined.join(joined.groupBy("component").agg(F.min("low").alias("component_id")), "component").select(
        "set_id", "component_id")
    return signed, alone.union(joined)


def keep_one_per_component(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                           percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component one row stays,
    the one with the smallest id.

    Texts without words are never copies of each other, so all such rows stay.
    Columns are those of ``docs``.
    """
    folder = run_dir(docs.sparkSession, "jaccard")
    classes = write_table(jaccard_components(docs, id_col, text_col, words, percent, folder, keep_row=True),
                          f"{folder}/classes").filter("n_shingles > 0")
    group = F.coalesce(F.col("component_id"), F.col("row"))
    first = F.min(F.struct(F.col(id_col).isNull().alias("last"), id_col, "row"))["row"]
    stays = classes.groupBy(group.alias("g")).agg(first.alias("row")).select("row").distinct()
    rows = classes.groupBy("row").agg(F.count("*").alias("copies")).join(stays.withColumn("stays", F.lit(True)), "row", "left")
    special = write_table(rows.filter("stays is null or copies > 1").select(F.col("row").alias("_row"), "stays"), f"{folder}/special")
    again = write_table(special.filter("stays").select("_row"), f"{folder}/repeated")
    named = docs.withColumn("_row", F.xxhash64(F.col(id_col).cast("long"), F.col(text_col)))
    # Rows that repeat as a whole are few, and the copies of one are combined before they move.
    return named.join(special, "_row", "left_anti").unionByName(
        named.join(again, "_row", "left_semi").dropDuplicates(["_row"])).drop("_row")
