"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

Texts are cut into pieces (words with their leading space, numbers, runs of
punctuation or white space, English contractions), and each piece is merged on
its own. A piece's start depends on what stands before it, so the cut is a
small automaton; its steps are functions on states, and as these compose
associatively, a prefix scan over whole blocks of characters gives every state
at once. Merged pieces are cached, as words repeat.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS = "byte_bpe_multi_50k.tiktoken"
#: Characters that are scanned together; a longer text makes a block of its own.
BLOCK = 1 << 20
#: Pieces that a Python worker remembers.
CACHED = 300_000

# Classes of characters. GLUE: a space before a word, which joins it; LONE: the last white space before a word, if it is
# no plain space; BLANK: other white space; SHORT and LONG: apostrophes before one or two letters of a contraction.
LETTER, NUMBER, OTHER, GLUE, LONE, BLANK, SHORT, LONG, BREAK = range(9)
WHITE = [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# States: in a run of letters, numbers, other signs or white space; after a space that joins the next run; where any
# character starts a piece; with one or two letters of a contraction to come.
IN_LETTERS, IN_NUMBER, IN_OTHER, IN_BLANK, GLUED, FREE, ONE, TWO = range(8)


def _next(state: int, kind: int) -> int:
    if kind == BREAK:
        return FREE
    if state in (ONE, TWO):
        return {TWO: ONE, ONE: FREE}[state]
    if kind in (SHORT, LONG):
        return IN_OTHER if state in (IN_OTHER, GLUED) else {SHORT: ONE, LONG: TWO}[kind]
    return {LETTER: IN_LETTERS, NUMBER: IN_NUMBER, OTHER: IN_OTHER, GLUE: GLUED, LONE: FREE, BLANK: IN_BLANK}[kind]


def _starts(state: int, kind: int) -> bool:
    continued = {IN_LETTERS: (LETTER,), IN_NUMBER: (NUMBER,), IN_OTHER: (OTHER, SHORT, LONG), IN_BLANK: (BLANK,), FREE: ()}
    return state in continued and kind not in continued[state]


def _compositions() -> tuple[np.ndarray, np.ndarray]:
    """All functions that the classes' steps compose to (the first ones are the steps), and the table of compositions."""
    steps = [tuple(_next(s, k) for s in range(8)) for k in range(9)]
    known = list(dict.fromkeys(steps))
    assert len(known) == len(steps)
    for f in known:
        known += [g for step in steps if (g := tuple(step[s] for s in f)) not in known]
    place = {f: i for i, f in enumerate(known)}
    return np.array(known, np.uint8), np.array([[place[tuple(g[s] for s in f)] for g in known] for f in known], np.uint16)


FUNCTIONS, COMPOSED = _compositions()
STARTS = np.array([[_starts(s, k) for k in range(9)] for s in range(8)])


def _class_table() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    table[WHITE] = BLANK
    return table


def scan(steps: np.ndarray) -> np.ndarray:
    """Each prefix of ``steps`` composed: rows are scanned side by side, then shifted by the rows before them."""
    if len(steps) <= 64:
        out = steps.astype(np.uint16)
        for i in range(1, len(out)):
            out[i] = COMPOSED[out[i - 1], out[i]]
        return out
    width = max(64, int(len(steps) ** 0.5))
    rows = np.full((-(-len(steps) // width), width), BREAK, np.uint16)
    rows.reshape(-1)[: len(steps)] = steps
    columns = np.ascontiguousarray(rows.T)
    for i in range(1, width):
        columns[i] = COMPOSED[columns[i - 1], columns[i]]
    before = scan(columns[-1])[:-1]
    columns[:, 1:] = COMPOSED[before, columns[:, 1:]]
    return np.ascontiguousarray(columns.T).reshape(-1)[: len(steps)]


class Encoder(dict):
    """Token ids of texts; as a dict, it holds the ids of pieces, packed as unsigned 32-bit little-endian integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.classes = _class_table()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED:
            self.clear()
        self[piece] = ids = np.array(self.merge(piece.encode()), "<u4").tobytes()
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """The pair of neighbours of the lowest rank merges first, the leftmost of equals, until none has a rank."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        n = len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n))  # of the part that starts there; end 0: merged away
        pairs = [(r, i, i + 2) for i in range(n - 1) if (r := self.ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(pairs)
        while pairs:
            _, i, stop = heapq.heappop(pairs)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := self.ranks.get(piece[i : end[stop]])) is not None:
                    heapq.heappush(pairs, (r, i, end[stop]))
            if i and (r := self.ranks.get(piece[before[i] : stop])) is not None:
                heapq.heappush(pairs, (r, before[i], stop))
        return [self.ranks[piece[i : end[i]]] for i in range(n) if end[i]]

    def cut(self, texts: list[str]) -> Iterator[list[str]]:
        """The pieces of each text."""
        joined = "\n".join(texts) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = self.classes[codes]
        stops = np.cumsum([len(t) + 1 for t in texts]) - 1
        blank = kinds == BLANK
        last = blank[:-1] & ~blank[1:]
        last[stops[:-1]] = False
        kinds[:-1][last] = np.where(codes[:-1][last] == 32, GLUE, LONE)
        for at in np.flatnonzero(codes == 39).tolist():
            if joined[at + 1] in "stmd":
                kinds[at] = SHORT
            elif joined[at + 1 : at + 3] in ("re", "ve", "ll"):
                kinds[at] = LONG
        kinds[stops] = BREAK
        states = FUNCTIONS[scan(kinds), FREE]
        starts = np.flatnonzero(STARTS[np.concatenate(([FREE], states[:-1])), kinds])
        bounds = np.searchsorted(starts, stops).tolist()
        starts = starts.tolist()
        first = 0
        for stop, bound in zip(stops.tolist(), bounds):
            own = starts[first:bound]
            yield [joined[a:b] for a, b in zip(own, [*own[1:], stop])]
            first = bound + 1  # the break starts a piece, too

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        block, size = [], 0
        for text in texts:
            if block and size + len(text) > BLOCK:
                yield from (b"".join(map(self.__getitem__, pieces)) for pieces in self.cut(block))
                block, size = [], 0
            block.append(text)
            size += len(text)
        if block:
            yield from (b"".join(map(self.__getitem__, pieces)) for pieces in self.cut(block))


def read_ranks(data: bytes) -> dict[bytes, int]:
    """The vocabulary in a file of lines with a token in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


def _vocabulary(documents: DataFrame, ranks_path: str | None):
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        return documents.sparkSession.sparkContext.broadcast(f.read())  # one vocabulary, under 1 MB


def _other_columns(df: DataFrame, *taken: str) -> list:
    return [f"`{c}`" for c in df.columns if c.lower() not in taken]


def encode(documents: DataFrame, text: str = "text", ranks_path: str | None = None) -> DataFrame:
    """Replaces ``text`` by ``ids`` and ``offsets``, both packed as unsigned 32-bit little-endian integers.

    ``offsets`` holds the byte at which each token starts in the UTF-8 text. A
    null text counts as empty and gives empty values. Columns of the input
    that are called ids or offsets are replaced.
    """
    data = _vocabulary(documents, ranks_path)
    rows = documents.select(*_other_columns(documents, "ids", "offsets", text.lower()), F.coalesce(F.col(text), F.lit("")).alias("ids"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks = read_ranks(data.value)
        encoder = Encoder(ranks)
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        lengths[list(ranks.values())] = list(map(len, ranks))
        for batch in batches:
            ids = list(encoder.encode(batch["ids"].tolist()))
            sizes = (lengths[np.frombuffer(x, "<u4")] for x in ids)
            yield batch.assign(ids=ids, offsets=[(np.cumsum(n) - n).astype("<u4").tobytes() for n in sizes])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]]
    return rows.mapInPandas(run, ", ".join([*schema, "ids binary", "offsets binary"]))


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Replaces ``ids`` and ``offsets`` by ``decoded``, the text's bytes; null ids give no bytes."""
    data = _vocabulary(encoded, ranks_path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks = read_ranks(data.value)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        lengths = np.array(list(map(len, tokens)))
        starts = np.cumsum(lengths) - lengths
        letters = np.frombuffer(b"".join(tokens), np.uint8)

        def text(ids: bytes | None, offsets: bytes | None) -> bytes:
            ids, offsets = np.frombuffer(ids or b"", "<u4"), np.frombuffer(offsets or b"", "<u4").astype(np.int64)
            sizes = lengths[ids]
            # Each byte's place in the joined vocabulary: its token's start there, shifted by its place in the token.
            return letters[np.repeat(starts[ids] - offsets, sizes) + np.arange(sizes.sum())].tobytes()

        for batch in batches:
            decoded = [text(*pair) for pair in zip(batch["ids"], batch["offsets"])]
            yield batch.drop(columns=["ids", "offsets"]).assign(decoded=decoded)

    rest = encoded.select(*_other_columns(encoded, "ids", "offsets", "decoded"), "ids", "offsets")
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema[:-2]]
    return rest.mapInPandas(run, ", ".join([*schema, "decoded binary"]))
