"""Write texts as token ids in a packed binary format, and read them back.

A token file is a Parquet file whose rows are runs of whole documents.  The ids of a run are
cut into blocks of ``BLOCK`` ids, and each block is packed on its own into 64-bit words
(Simple-8b).  The top four bits of a word are its selector, which says how many ids share the
other 60 bits, from 60 ids of one bit to a single escaped id of up to 60 bits.  ``blocks`` holds
each block's first word, so blocks can be decoded alone or all at once.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from synclens.llm.text import worker_state

BLOCK = 1024
# Ids per word for selectors 0 to 13; each takes 60 / ids bits.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = tuple(60 // n for n in COUNTS)
RUN_IDS = 1 << 20
# Cached pieces of text per Python worker.
CACHED = 600_000
SIGHTINGS = 1 << 24
FILE_SCHEMA = ("part int, run int, first long, doc_ids array<long>, lengths array<long>, "
               "blocks array<int>, words binary")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack ids below 2^60 into words; also returns each block's first word."""
    rows = -(-len(ids) // BLOCK)
    # Every block is followed by zeros, so its last word may be filled up.
    table = np.zeros((rows, BLOCK + COUNTS[0]), np.uint64)
    filled = np.zeros(rows * BLOCK, np.uint64)
    filled[:len(ids)] = ids
    table[:, :BLOCK] = filled.reshape(rows, BLOCK)
    table = table.ravel()
    # Bits of the widest of the next n ids, for growing n.
    widest = np.frexp(table.astype(np.float64))[1].astype(np.uint8)
    if table.size and int(table.max()) >> 53:
        widest = np.array([int(x).bit_length() for x in table], np.uint8)
    selector = np.full(len(table), len(COUNTS) - 1, np.uint8)
    reach = 1
    for k in reversed(range(len(COUNTS) - 1)):
        while reach < COUNTS[k]:
            step = min(reach, COUNTS[k] - reach)
            widest[:-step] = np.maximum(widest[:-step], widest[step:])
            reach += step
        selector[widest <= WIDTHS[k]] = k
    count = np.array(COUNTS)
    taken = np.zeros(len(table), bool)
    at = np.arange(rows) * (BLOCK + COUNTS[0])
    end = at + BLOCK
    while len(at):
        taken[at] = True
        at = at + count[selector[at]]
        open_ = at < end
        at, end = at[open_], end[open_]
    starts = np.flatnonzero(taken)
    used = selector[starts]
    words = used.astype(np.uint64) << np.uint64(60)
    for k, (n, width) in enumerate(zip(COUNTS, WIDTHS)):
        own = np.flatnonzero(used == k)
        for j in range(n if len(own) else 0):
            words[own] |= table[starts[own] + j] << np.uint64(j * width)
    return words, np.searchsorted(starts, np.arange(rows) * (BLOCK + COUNTS[0])).astype(np.int32)


def unpack(words: np.ndarray, blocks: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids packed in ``words``."""
    table = np.zeros((len(blocks), BLOCK + COUNTS[0]), np.uint64)
    flat = table.ravel()
    used = (words >> np.uint64(60)).astype(np.uint8)
    held = np.array(COUNTS)[used]
    before = np.cumsum(held) - held
    block = np.repeat(np.arange(len(blocks)), np.diff(np.append(blocks, len(words))))
    starts = before - before[blocks][block] + block * (BLOCK + COUNTS[0])
    for k, (n, width) in enumerate(zip(COUNTS, WIDTHS)):
        own = np.flatnonzero(used == k)
        for j in range(n if len(own) else 0):
            flat[starts[own] + j] = (words[own] >> np.uint64(j * width)) & np.uint64((1 << width) - 1)
    return table[:, :BLOCK].ravel()[:count]


class ByteLevelEncoder:
    """Encodes whole texts with a byte-level BPE tokenizer, remembering frequent pieces.

    Its tokens never reach across a single space between two other characters, except that
    the space joins what follows.  Texts are cut there, and the ids of a piece are looked up.
    A text that may hold special tokens is encoded whole.
    """

    PRETOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    CUT = regex.compile(r"(?<=\S) (?=\S)")
    RUN = regex.compile(r"^\s|\s\s|\s$")
    # Special tokens, and characters that regular-expression libraries class differently.
    WHOLE = regex.compile(r"<\||[\x1C-\x1F\x85]")

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # The vocabulary writes printable bytes as themselves, the others from 256 on.
        hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
        self.visible = {b: 256 + i for i, b in enumerate(hidden)}
        self.space = chr(self.visible[ord(" ")])
        self.pieces: dict[str, bytes] = {}
        self.seen = bytearray(SIGHTINGS)
        self.part = lru_cache(maxsize=10_000)(self._token)

    def _token(self, part: str) -> bytes:
        """Ids of a part that the tokenizer never joins with its neighbours."""
        if not part.isascii() or not part.isprintable():
            part = part.encode().decode("latin-1").translate(self.visible)
        else:
            part = part.replace(" ", self.space)
        return array("I", [token.id for token in self.model.tokenize(part)]).tobytes()

    def _piece(self, piece: str) -> bytes:
        """Ids of a space and ``piece``."""
        if piece.isalpha():
            return self._token(" " + piece)
        first, *others = self.PRETOKENS.findall(" " + piece)
        # Most new pieces are known words with other punctuation.
        known = self.pieces.get(first[1:]) if others else None
        return (known or self._token(first)) + b"".join(map(self.part, others))

    def __call__(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit numbers."""
        if self.WHOLE.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        first, *pieces = self.CUT.split(text) if self.RUN.search(text) else text.split(" ")
        start = b"".join(map(self.part, self.PRETOKENS.findall(first)))
        found = self.pieces
        try:
            return start + b"".join([found[p] for p in pieces])
        except KeyError:
            new = {p: self._piece(p) for p in set(pieces) if p not in found}
        ids = start + b"".join([new[p] if p in new else found[p] for p in pieces])
        if len(found) < CACHED:
            # Pieces are remembered from their second text on; most never come back.
            for piece, tokens in new.items():
                place = hash(piece) & (SIGHTINGS - 1)
                if self.seen[place]:
                    found[piece] = tokens
                self.seen[place] = 1
        return ids


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Encode the whole text of every document and write the ids in order of ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``; a null text has no ids.  ``end_id`` follows each
    document.  Null ids come first, and rows that repeat an id follow one another.
    ``tokenizer`` is a byte-level BPE vocabulary that every executor can open.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_state(tokenizer, lambda: ByteLevelEncoder(tokenizer))
        end = np.uint32(end_id).tobytes()
        part, run, first = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            doc_ids, texts, at = batch["doc_id"], batch["text"], 0
            while at < len(texts):
                start, held, lengths = at, [], []
                while at < len(texts) and sum(lengths) < RUN_IDS:
                    held.append(encode(texts[at].as_py() or "") + end)
                    lengths.append(len(held[-1]) // 4)
                    at += 1
                words, blocks = pack(np.frombuffer(b"".join(held), np.uint32))
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "run": run, "first": first, "lengths": lengths,
                    "doc_ids": doc_ids[start:at].to_pylist(), "blocks": blocks,
                    "words": words.astype("<u8").tobytes()}], schema=schema)
                run, first = run + 1, first + sum(lengths)

    schema = pa.schema([("part", pa.int32()), ("run", pa.int32()), ("first", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        ("blocks", pa.list_(pa.int32())), ("words", pa.binary())])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", F.xxhash64("text"))
    ordered.mapInArrow(run, FILE_SCHEMA).write.option("compression", "zstd").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            lengths = batch["lengths"][row].values.to_numpy()
            ends = np.cumsum(lengths)
            ids = unpack(np.frombuffer(batch["words"][row].as_buffer(), "<u8"),
                         batch["blocks"][row].values.to_numpy(), int(ends[-1])).astype("<u4")
            sums = [zlib.crc32(ids[end - n:end]) for n, end in zip(lengths, ends)]
            start = batch["before"][row].as_py() + ends - lengths
            yield pa.RecordBatch.from_arrays(
                [batch["doc_ids"][row].values, pa.array(start), pa.array(lengths),
                 pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What the token files at ``path`` hold of each document.

    Returns ``doc_id``; ``start``, the number of ids before it over all files; ``n_tokens``, its
    ids with the end id; and ``ids_crc32``, the checksum of its ids as 32-bit numbers.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    # One row for each file.
    parts = files.groupBy("part").agg(F.max(F.col("first") + total).alias("ids"))
    parts = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("ahead"))
    runs = files.join(F.broadcast(parts), "part").select(
        "doc_ids", "lengths", "blocks", "words", (F.col("ahead") + F.col("first")).alias("before"))
    return runs.mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
