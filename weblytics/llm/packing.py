"""Pack tokenized documents into sequences of fixed length by best-two-fit.

Documents are tokenized where they are read; only their lengths travel on.
Pieces are dealt by hash into packs of about ``pieces_per_task``, large enough
that the one unfinished sequence of each does not count. Within a pack, a
sequence is filled greedily with the largest piece that fits. Then its smallest
piece gives way to the two unpacked pieces that fill the gap most tightly, if
any do so better.

Documents with a place in training are dealt by ranges of it instead, and packed
a short stretch at a time, so that the numbers of the sequences follow it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from weblytics.llm.scratch import stored

_MEMO_WORDS = 500_000  # about 80 MB
STRETCH = 2000
TOKENS_PER_BATCH = 1_000_000  # 4 MB of ids


class WordTokenizer(dict):
    """Token ids of texts under a tokenizer whose tokens never span ASCII white space.

    Words recur, so the dict remembers their ids as little-endian bytes; the
    memory starts afresh when it holds many words.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)

    def __missing__(self, word: str) -> bytes:
        """Tokenize a new word; forms that differ in case or a last full stop or comma share the work.

        The tokenizer lower-cases, and its tokens never span letters and punctuation.
        """
        if word[-1:] in (".", ",") and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isascii() and word != word.lower():
            ids = self[word.lower()]
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def ids(self, text: str | None) -> np.ndarray:
        text = text or ""
        for space in "\t\n\r\f\v":
            text = text.replace(space, " ")
        if len(self) > _MEMO_WORDS:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, text.split(" "))), "<u4")


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that later tasks find the words of earlier ones."""
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", *,
                 max_tokens: int = 4096, end_id: int = 1, keep_ids: bool = False,
                 place: Column | None = None) -> DataFrame:
    """Tokenize ``docs`` and cut what is longer than ``max_tokens``.

    Returns per piece ``id_col``, ``piece`` (from 0), ``start``, ``length`` and
    ``ids_crc32`` of its ids as little-endian 32-bit numbers, with ``keep_ids``
    also ``ids``, and with ``place`` its value for the document. Each document ends with ``end_id``, so an empty or null text
    is one piece of one token. Repeated rows are separate documents.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a vocabulary file of a few MB
    own = ["id"] if place is None else ["id", "place"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            for pieces, ids in _cut(batch["text"], tokenizer, end_id, max_tokens, keep_ids):
                row, *numbers = zip(*pieces)
                doc, *places = (batch[c].take(pa.array(row)) for c in own)
                columns = [doc, pa.array(numbers[0], pa.int32()), *(pa.array(n, pa.int64()) for n in numbers[1:])]
                if keep_ids:
                    ends = np.cumsum([0, *numbers[2]], dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, np.concatenate(ids).view(np.int32)))
                yield pa.RecordBatch.from_arrays([*columns, *places], names)

    names = [id_col, "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids, *own[1:]]
    id_type = docs.schema[id_col].dataType.simpleString()
    places = [] if place is None else [place.cast("string").alias("place")]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *places).mapInArrow(
        run, f"`{id_col}` {id_type}, piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * keep_ids + ", place string" * len(places))


def _cut(texts: pa.Array, tokenizer: WordTokenizer, end_id: int, max_tokens: int,
         keep_ids: bool) -> Iterator[tuple[list[tuple[int, ...]], list[np.ndarray]]]:
    """Pieces (row, piece, start, length, crc32) and, if kept, their ids, so many at a time that both stay small."""
    pieces, kept, tokens = [], [], 0
    for row, text in enumerate(texts):
        ids = np.append(tokenizer.ids(text.as_py()), np.array(end_id, "<u4"))
        for piece, start in enumerate(range(0, len(ids), max_tokens)):
            part = ids[start:start + max_tokens]
            pieces.append((row, piece, start, len(part), zlib.crc32(part)))
            if keep_ids:
                kept.append(part)
        tokens += len(ids)
        if tokens >= TOKENS_PER_BATCH:
            yield pieces, kept
            pieces, kept, tokens = [], [], 0
    if pieces:
        yield pieces, kept


class _Pool:
    """Unpacked pieces by length, with the lengths at hand as bits of a number and of its mirror image."""

    def __init__(self, lengths: np.ndarray, size: int):
        self.size, self.at_hand, self.mirror = size, 0, 0
        self.pieces: list[list[int]] = [[] for _ in range(size + 1)]
        for piece, length in enumerate(lengths.tolist()):
            self.put(length, piece)

    def put(self, length: int, piece: int) -> None:
        if not self.pieces[length]:
            self.at_hand |= 1 << length
            self.mirror |= 1 << (self.size - length)
        self.pieces[length].append(piece)

    def take(self, length: int) -> int:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            self.at_hand ^= 1 << length
            self.mirror ^= 1 << (self.size - length)
        return piece

    def largest(self, gap: int) -> int:
        """The largest length at hand up to ``gap``, 0 if there is none."""
        return max(0, (self.at_hand & ((2 << gap) - 1)).bit_length() - 1)

    def tightest_pair(self, gap: int, above: int) -> tuple[int, int] | None:
        """Two lengths at hand with the largest sum in (above, gap]."""
        for total in range(gap, above, -1):
            first = self.at_hand & (self.mirror >> (self.size - total)) & ((1 << total) - 1)
            if total % 2 == 0 and len(self.pieces[total // 2]) == 1:
                first &= ~(1 << total // 2)
            if first:
                length = first.bit_length() - 1
                return length, total - length
        return None


def best_two_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and offset of every piece; lengths are from 1 to ``size``."""
    pool = _Pool(lengths, size)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while pool.at_hand:
        packed, gap = [], size
        while length := pool.largest(gap):
            packed.append((length, pool.take(length)))
            gap -= length
        if gap and len(packed) > 1:
            smallest = packed[-1][0]  # pieces come in order of falling length
            if pair := pool.tightest_pair(gap + smallest, smallest):
                given_back = packed.pop()
                packed += [(length, pool.take(length)) for length in pair]
                pool.put(*given_back)
        place = 0
        for length, piece in packed:
            sequence[piece], offset[piece] = number, place
            place += length
        number += 1
    return sequence, offset


def pack_in_order(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``best_two_fit`` for each stretch of pieces, with sequences numbered by the mean place of their pieces."""
    sequences, offsets, done = [], [], 0
    for start in range(0, len(lengths), STRETCH):
        sequence, offset = best_two_fit(lengths[start:start + STRETCH], size)
        mean = np.bincount(sequence, np.arange(len(sequence))) / np.bincount(sequence)
        number = np.empty(len(mean), np.int64)
        number[np.argsort(mean, kind="stable")] = np.arange(len(mean))
        sequences.append(number[sequence] + done)
        offsets.append(offset)
        done += len(mean)
    return np.concatenate(sequences), np.concatenate(offsets)


def _tables(batches: Iterator[pa.RecordBatch], rows: int | None) -> Iterator[pa.Table]:
    """The rows of all batches in tables of ``rows`` rows, the last one shorter; in one table if None."""
    waiting, size = [], 0
    for batch in batches:
        while rows and size + len(batch) >= rows:
            yield pa.Table.from_batches([*waiting, batch.slice(0, rows - size)])
            batch = batch.slice(rows - size)
            waiting, size = [], 0
        if len(batch):
            waiting.append(batch)
            size += len(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def pack(pieces: DataFrame, *, max_tokens: int = 4096, pieces_per_task: int = 50_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` in it.

    ``pieces`` needs ``length``, from 1 to ``max_tokens``; all its columns stay
    but ``place``. If it has that, sequences are numbered in its order.
    It is read twice, so pass a stored table. Sequences have no gaps and hold
    at most ``max_tokens`` tokens; an empty table gives an empty result.
    """
    tasks = max(1, -(-pieces.count() // pieces_per_task))
    ordered = "place" in pieces.columns
    fit = pack_in_order if ordered else best_two_fit

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for table in _tables(batches, STRETCH if ordered else None):
            sequence, offset = fit(table["length"].to_numpy(), max_tokens)
            packed = table.drop_columns(["place"] * ordered).append_column("sequence_id", pa.array(sequence + first))
            yield from packed.append_column("offset", pa.array(offset)).to_batches()
            first += int(sequence.max()) + 1

    schema = StructType([*(f for f in pieces.schema if f.name != "place"), StructField("sequence_id", LongType()), StructField("offset", LongType())])
    if ordered:
        return pieces.repartitionByRange(tasks, "place", "piece").sortWithinPartitions("place", "piece").mapInArrow(run, schema)
    row = F.xxhash64(*pieces.columns)  # the same order in every run
    return pieces.repartition(tasks, row).sortWithinPartitions(row).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_json: str, *, max_tokens: int = 4096, **options) -> DataFrame:
    """Tokenize and pack ``docs``: the columns of ``token_pieces`` with ``sequence_id`` and ``offset``."""
    pieces = stored(token_pieces(docs, tokenizer_json, max_tokens=max_tokens, **options), "token-pieces")
    return pack(pieces, max_tokens=max_tokens)
