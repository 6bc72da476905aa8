"""Token counts by finite-state transducers compiled from a BPE tokenizer.

Two deterministic machines read the text.  The first, of a few states, cuts it
into words.  Text is laid out in chunks of equal length; for each chunk a map
says in which state it ends for every state it may start in.  A parallel
prefix scan composes the maps, which gives each chunk its true first state, and
then all chunks are read side by side.

The second machine reads a word's bytes, and each transition carries the change
in the number of tokens.  Its state holds what the rest of the word can still
depend on: every piece under way that may become a token, the token before it,
and how many tokens ago it began.  A token may follow another exactly if the
two merge to themselves, so the machine agrees with the merge rules.  States are
built when first reached.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotrope.llm import text_arrays as ta
from heliotrope.llm.char_classes import LETTER, NUMBER, OTHER, SPACE, class_table, code_points

CHUNK = 256
MAX_STATES = 500_000
SLICE_CHARS = 4 << 20

# Symbols of the splitter: the four classes, then characters with a role in English endings.
APOSTROPHE, SHORT, R, V, L, E = range(4, 10)
# States: at a token's end, in letters, in other characters, after a leading apostrophe, then r, v or l after it.
FRESH, IN_LETTERS, IN_OTHER, LEADING, AFTER_R, AFTER_V, AFTER_L = range(7)
BREAK, BREAK_EARLIER = 1, 2  # a token starts at this character, or at the one before


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next states and breaks for 's 't 're 've 'm 'll 'd, letters, one digit, others."""
    step, emit = np.zeros((7, 10), np.uint8), np.zeros((7, 10), np.uint8)
    letters = (LETTER, SHORT, R, V, L, E)
    for state in range(7):
        late = BREAK_EARLIER if state >= AFTER_R else 0  # the ending did not come about
        for symbol in letters:
            step[state, symbol] = IN_LETTERS
            emit[state, symbol] = late or (0 if state == IN_LETTERS else BREAK)
        step[state, SPACE], emit[state, SPACE] = FRESH, late
        step[state, NUMBER], emit[state, NUMBER] = FRESH, late | BREAK
        run_on = state in (IN_OTHER, LEADING)
        for symbol, then in ((OTHER, IN_OTHER), (APOSTROPHE, LEADING)):
            step[state, symbol] = IN_OTHER if run_on else then
            emit[state, symbol] = 0 if run_on else late | BREAK
    for symbol, then in ((SHORT, FRESH), (R, AFTER_R), (V, AFTER_V), (L, AFTER_L)):
        step[LEADING, symbol], emit[LEADING, symbol] = then, 0
    for state, symbol in ((AFTER_R, E), (AFTER_V, E), (AFTER_L, L)):
        step[state, symbol], emit[state, symbol] = FRESH, 0
    return step, emit


STEP, EMIT = _splitter()


@lru_cache(1)
def _symbols() -> np.ndarray:
    table = class_table().copy()
    for characters, symbol in (("'", APOSTROPHE), ("stmd", SHORT), ("r", R), ("v", V), ("l", L), ("e", E)):
        table[[ord(c) for c in characters]] = symbol
    return table


def word_spans(points: np.ndarray, chunk: int = CHUNK) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in code points that end in a space."""
    n = len(points)
    symbols = np.zeros(-(-n // chunk) * chunk, np.uint8)
    symbols[:n] = _symbols()[points]
    grid = np.ascontiguousarray(symbols.reshape(-1, chunk).T)
    maps = np.repeat(np.arange(7, dtype=np.uint8)[None], grid.shape[1], 0)  # chunk x first state
    for column in grid:
        maps = STEP[maps, column[:, None]]
    hop = 1
    while hop < len(maps):  # after this, row i maps the start of the text to the end of chunk i
        maps[hop:] = np.take_along_axis(maps[hop:], maps[:-hop], 1)
        hop *= 2
    state = np.concatenate([[FRESH], maps[:-1, FRESH]]).astype(np.uint8)
    emitted = np.empty_like(grid)
    for i, column in enumerate(grid):
        emitted[i] = EMIT[state, column]
        state = STEP[state, column]
    emitted = emitted.T.ravel()[:n]
    begins = (emitted & BREAK).astype(bool)
    begins[:-1] |= (emitted[1:] & BREAK_EARLIER).astype(bool)
    starts = np.flatnonzero(begins)
    stops = np.flatnonzero(begins | (symbols[:n] == SPACE))
    return starts, stops[np.searchsorted(stops, starts, "right")]


@lru_cache(1)
def _byte_names() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordTransducer:
    """Counts the tokens of single words."""

    def __init__(self, merges: list[tuple[str, str]], word_end: str = ""):
        self.rank = {tuple(pair): i for i, pair in enumerate(merges)}
        names = _byte_names()
        self.symbols = names + [name + word_end for name in names]  # the last byte of a word has its own symbol
        self.pieces: dict[str, tuple[str, ...]] = {name: (name,) for name in self.symbols}
        for a, b in merges:
            self.pieces.setdefault(a + b, self.pieces[a] + self.pieces[b])
        self.trie: list[dict[str, int]] = [{}]
        self.token_at: dict[int, str] = {}
        for token, parts in self.pieces.items():
            node = 0
            for part in parts:
                if part not in self.trie[node]:
                    self.trie[node][part] = len(self.trie)
                    self.trie.append({})
                node = self.trie[node][part]
            self.token_at[node] = token
        self.fits: dict[tuple[str | None, str], bool] = {}
        self.reset()

    def reset(self) -> None:
        start = ((0, None, 0),)
        self.states, self.number, self.steps = [start], {start: 0}, [{}]

    def merged(self, parts: tuple[str, ...]) -> list[str]:
        """Apply the merge of lowest rank, leftmost first, until none is left."""
        parts = list(parts)
        while len(parts) > 1:
            rank, at = min((self.rank.get(pair, len(self.rank)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.rank):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, before: str | None, token: str) -> bool:
        key = (before, token)
        if key not in self.fits:
            pieces = self.pieces[token] if before is None else self.pieces[before] + self.pieces[token]
            self.fits[key] = self.merged(pieces) == ([token] if before is None else [before, token])
        return self.fits[key]

    def build(self, state: int, symbol: int) -> tuple[int, int]:
        """The transition of ``state`` by ``symbol``: next state, change in tokens."""
        name, still, last, change = self.symbols[symbol], [], None, 0
        for node, before, ago in self.states[state]:
            node = self.trie[node].get(name)
            if node is None:
                continue
            if last is None and node in self.token_at and self.may_follow(before, self.token_at[node]):
                last, change = self.token_at[node], 1 - ago
            if self.trie[node]:
                still.append((node, before, ago))
        then = (*((node, before, ago + change) for node, before, ago in still), (0, last, 0))
        if then not in self.number:
            self.number[then] = len(self.states)
            self.states.append(then)
            self.steps.append({})
        self.steps[state][symbol] = (self.number[then], change)
        return self.steps[state][symbol]

    def count(self, word: bytes) -> int:
        if len(self.states) > MAX_STATES:  # bounds memory; what is needed again is built again
            self.reset()
            self.fits.clear()
        state = total = 0
        for symbol in (*word[:-1], word[-1] + 256):
            state, change = self.steps[state].get(symbol) or self.build(state, symbol)
            total += change
        return total


class TokenCounter:
    """Counts tokens as a tokenizer file with word ends, lower case and the usual English endings does."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.words = WordTransducer(merges, model["end_of_word_suffix"] or "")
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")

    @staticmethod
    def normal(text: str) -> str:
        text = text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower()

    def counts(self, texts: list[str]) -> np.ndarray:
        """Tokens of every whole text."""
        extra, ends, parts, size = np.zeros(len(texts), np.int64), [], [], 0
        for i, text in enumerate(texts):
            found = self.special.findall(text) 
            extra[i] = len(found)
            plain = " ".join(map(self.normal, self.special.split(text))) if found else self.normal(text)
            parts.append(plain)
            size += len(plain) + 1
            ends.append(size)
        if not size:
            return extra
        joined = " ".join([*parts, ""])
        points = code_points(joined)
        starts, stops = word_spans(points)
        data = np.frombuffer(joined.encode(), np.uint8)
        if len(data) == len(points):
            first, last = starts, stops
        else:
            at = np.flatnonzero((data & 0xC0) != 0x80)
            first, last = at[starts], at[stops]
        _, example, same = np.unique(ta.word_hashes(data, first, last), return_index=True, return_inverse=True)
        raw = data.tobytes()
        tokens = np.array([self.words.count(raw[a:b]) for a, b in zip(first[example].tolist(), last[example].tolist())], np.int64)
        total = np.concatenate([[0], np.cumsum(tokens[same])])
        cuts = np.searchsorted(starts, [0, *ends])
        return extra + np.diff(total[cuts])


@lru_cache(2)
def counter(definition: str) -> TokenCounter:
    """One counter for each Python worker, so that states stay built between tasks."""
    return TokenCounter(definition)


def _count(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(definition)
        for batch in batches:
            lo = 0
            while lo < len(batch):
                texts, size = [], 0
                while lo + len(texts) < len(batch) and size < SLICE_CHARS:
                    texts.append(batch["text"][lo + len(texts)].as_py() or "")
                    size += len(texts[-1])
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(lo, len(texts)), pa.array([len(t.encode()) for t in texts], pa.int64()),
                     pa.array(tokens.counts(texts), pa.int64())], names=["id", "n_bytes", "n_tokens"])
                lo += len(texts)
    return run


def count_tokens(texts: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, n_bytes, n_tokens) for every row; ``tokenizer`` is the path of a tokenizer's JSON file.

    A special token written out in a text counts as one token.  A null text
    is empty.  Repeated rows and null ids stay; other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    return texts.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _count(definition), "id long, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
