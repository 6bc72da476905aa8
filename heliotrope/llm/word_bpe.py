"""Byte-level BPE encoding that encodes every distinct word once.

Texts are cut into pre-tokens ("words").  Blocks of texts hold their words as
numbers into a list of the block's distinct words.  These lists go through one
shuffle by word hash, so that all uses of a word meet in one task, which encodes
it once.  The ids go back to their blocks, where each text is put together
again by position.  Decoding looks up the bytes of each id in the vocabulary.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotrope.llm.char_classes import SPACE, class_table, code_points
from heliotrope.session import run_dir, write_table

BLOCK_CHARS = 20 << 20
OUTPUT_BYTES = 4 << 20
KNOWN_WORDS = 2_000_000
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary file at ``path``: a token in base64 and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def word_starts(text: str) -> np.ndarray:
    """Where each match of ``SPLIT_PATTERN`` starts in a text that isn't empty."""
    points = code_points(text)
    kind = class_table()[points]
    n = len(points)
    space = kind == SPACE
    start = np.ones(n, bool)
    start[1:] = kind[1:] != kind[:-1]
    # The last of several spaces stands apart from them, unless the text ends.
    start[1:-1] |= space[1:-1] & ~space[2:]
    # One blank belongs to the word that follows it.
    start[1:] &= space[1:] | (points[:-1] != 32)
    for at in np.flatnonzero((points == 39) & start).tolist():
        for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
            if text.startswith(ending, at + 1):
                start[at + 1] = False
                if at + 1 + len(ending) < n:
                    start[at + 1 + len(ending)] = True
                break
    return np.flatnonzero(start)


def split_words(text: str) -> list[str]:
    starts = word_starts(text).tolist() if text else []
    return [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])]


def _compress(content: bytes) -> bytes:
    return pa.Codec("zstd", compression_level=6).compress(content, asbytes=True) if content else b""


def _pack(values: np.ndarray) -> bytes:
    """Compressed whole numbers below 2^32: a byte for each, and the rest of those that need more."""
    more = np.ascontiguousarray(values[values >= 255] - 255, "<u4").view(np.uint8).reshape(-1, 4).T
    return len(more[0]).to_bytes(8, "little") + _compress(np.minimum(values, 255).astype(np.uint8).tobytes() + more.tobytes())


def _unpack(packed: bytes, n: int) -> np.ndarray:
    if not n:
        return np.zeros(0, np.uint32)
    m = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], n + 4 * m, "zstd", asbytes=True), np.uint8)
    values = planes[:n].astype(np.uint32)
    values[values == 255] += np.ascontiguousarray(planes[n:].reshape(4, m).T).view("<u4").ravel()
    return values


def _pack_strings(parts: list[bytes]) -> dict:
    whole = b"".join(parts)
    return {"n": len(parts), "lengths": _pack(np.array([len(x) for x in parts], np.uint32)), "size": len(whole),
            "content": _compress(whole)}


def _unpack_strings(x: dict) -> list[bytes]:
    whole = pa.decompress(x["content"], x["size"], "zstd", asbytes=True) if x["size"] else b""
    ends = np.cumsum(_unpack(x["lengths"], x["n"]), dtype=np.int64).tolist()
    return [whole[a:b] for a, b in zip([0, *ends[:-1]], ends)]


_STRINGS = "struct<n:long,lengths:binary,size:long,content:binary>"
_STRINGS_TYPE = pa.struct([("n", pa.int64()), ("lengths", pa.binary()), ("size", pa.int64()), ("content", pa.binary())])


def _blocks(parts: int, block_chars: int):
    """Blocks of texts: ids, words in each text, words as numbers, and the distinct words by part."""
    schema = pa.schema([("ids", pa.list_(pa.int64())), ("sizes", pa.binary()), ("n", pa.int64()), ("codes", pa.binary()),
                        ("part_of", pa.binary()), ("distinct", pa.int64()), ("words", pa.list_(_STRINGS_TYPE))])

    def block(ids: list, sizes: list[int], codes: list[np.ndarray], index: dict[str, int]) -> pa.RecordBatch:
        codes = np.concatenate([np.zeros(0, np.uint32), *codes])
        by_count = np.argsort(-np.bincount(codes, minlength=len(index)), kind="stable")
        rank = np.empty(len(index), np.uint32)
        rank[by_count] = np.arange(len(index), dtype=np.uint32)
        listed = list(index)
        words = [listed[i].encode() for i in by_count.tolist()]
        part_of = np.array([zlib.crc32(w) % parts for w in words], np.uint32)
        split: list[list[bytes]] = [[] for _ in range(parts)]
        for word, part in zip(words, part_of.tolist()):
            split[part].append(word)
        row = {"ids": ids, "sizes": _pack(np.array(sizes, np.uint32)), "n": len(codes), "codes": _pack(rank[codes]),
               "part_of": _pack(part_of), "distinct": len(words), "words": [_pack_strings(x) for x in split]}
        return pa.RecordBatch.from_pylist([row], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, codes, index, chars = [], [], [], {}, 0
        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                text = text.as_py() or ""
                words = split_words(text)
                codes.append(np.array([index.setdefault(w, len(index)) for w in words], np.uint32))
                ids.append(doc)
                sizes.append(len(words))
                chars += len(text)
                if chars >= block_chars:
                    yield block(ids, sizes, codes, index)
                    ids, sizes, codes, index, chars = [], [], [], {}, 0
        if ids:
            yield block(ids, sizes, codes, index)
    return run


def _encode_words(ranks: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        known: dict[bytes, bytes] = {}
        for batch in batches:
            for block, part, words in zip(batch["block"], batch["part"], batch["words"]):
                out = []
                for word in _unpack_strings(words.as_py()):
                    ids = known.get(word)
                    if ids is None:
                        if len(known) >= KNOWN_WORDS:  # bounds memory; a word that comes again is encoded again
                            known.clear()
                        ids = known[word] = np.array(encoding.encode_ordinary(word.decode()), "<u4").tobytes()
                    out.append(ids)
                yield pa.RecordBatch.from_arrays([pa.array([block.as_py()]), pa.array([part.as_py()], pa.int32()),
                                                  pa.array([_pack_strings(out)], _STRINGS_TYPE)], names=["block", "part", "ids"])
    return run


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch[name][i].as_py() for name in batch.schema.names}
            encoded = {x["part"]: iter(_unpack_strings(x["ids"])) for x in row["encoded"] or ()}
            by_code = [next(encoded[p]) for p in _unpack(row["part_of"], row["distinct"]).tolist()]
            codes = _unpack(row["codes"], row["n"])
            at, ids, texts, size = 0, [], [], 0
            for doc, words in zip(row["ids"], _unpack(row["sizes"], len(row["ids"])).tolist()):
                texts.append(b"".join(map(by_code.__getitem__, codes[at:at + words].tolist())))
                ids.append(doc)
                at += words
                size += len(texts[-1])
                if size >= OUTPUT_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.binary())], names=["id", "token_ids"])
                    ids, texts, size = [], [], 0
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.binary())], names=["id", "token_ids"])


def encode_texts(texts: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
                 parts: int | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(``id_col``, token_ids) for every row: ids as little-endian 32-bit numbers.

    A null text is empty and has no ids.  Repeated rows and null ids stay;
    other columns are ignored.  ``parts`` is the number of shares into which
    distinct words are split, by default the session's shuffle partitions.
    """
    spark = texts.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = run_dir(spark, "word-bpe")
    rows = texts.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = write_table(rows.mapInArrow(
        _blocks(parts, block_chars), f"ids array<long>, sizes binary, n long, codes binary, part_of binary, distinct long, words array<{_STRINGS}>"
    ).withColumn("block", F.monotonically_increasing_id()), f"{folder}/blocks")
    words = blocks.select("block", F.posexplode("words").alias("part", "words")).filter("words.n > 0")
    encoded = words.repartition(parts, "part").mapInArrow(_encode_words(ranks), f"block long, part int, ids {_STRINGS}")
    by_block = encoded.groupBy("block").agg(F.collect_list(F.struct("part", "ids")).alias("encoded"))
    return blocks.drop("words").join(by_block, "block", "left").drop("block").mapInArrow(
        _reassemble, "id long, token_ids binary").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes of its token ids in ``out_col``; null stays null.

    An id that the vocabulary lacks fails the job."""
    tokens = {rank: token for token, rank in ranks.items()}
    schema = encoded.drop(out_col).withColumn(out_col, F.lit(None).cast("binary")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lo = 0
            while lo < len(batch):
                texts, size = [], 0
                while lo + len(texts) < len(batch) and size < OUTPUT_BYTES:
                    ids = batch[ids_col][lo + len(texts)].as_py()
                    texts.append(ids and b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())))
                    size += len(texts[-1] or b"")
                part = batch.slice(lo, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, out_col])
                lo += len(texts)

    return encoded.drop(out_col).mapInArrow(run, schema)
