"""Packing tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minutebars.llm.common import stored

# Sequence ids: the task in the high bits, a counter within the task below.
TASK_SHIFT = 33
MERGED = 1 << 62
WORDS_KEPT = 1_000_000
LONGEST_KEPT = 64  # characters; with the number of words, this bounds what is kept


class WordIds(dict):
    """Token ids of words, as little-endian unsigned 32-bit integers.

    The byte-level pre-tokeniser never joins characters across a single space
    between two visible characters, so a text's ids are its words' ids in a
    row.  A word that begins or ends with white space, or is empty, breaks that
    rule and maps to None; such texts are encoded whole.
    """

    def __init__(self, encode, lead: str):
        self.encode, self.lead = encode, lead

    def __missing__(self, word: str) -> bytes | None:
        if len(self) >= WORDS_KEPT:
            self.clear()
        plain = word and not word[0].isspace() and not word[-1].isspace()
        ids = self.encode(self.lead + word) if plain else None
        if len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids


def byte_level_encoder(tokenizer_file: str):
    """A function from text to the ids of a byte-level BPE tokeniser file.

    The file's own vocabulary and merges are run by ``tiktoken``, which gives
    the same ids several times faster.  Added tokens of the file, such as
    ``<|endoftext|>``, keep their single id wherever a text spells them out.
    """
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as f:
        file = json.load(f)
    vocabulary = file["model"]["vocab"]
    added = {t["content"]: array("I", [t["id"]]).tobytes() for t in file.get("added_tokens") or []}
    if any(t[flag] for t in file.get("added_tokens") or [] for flag in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{tokenizer_file}: added tokens that depend on the text around them are not supported")
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    to_byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(to_byte[c] for c in piece): i for piece, i in vocabulary.items() if all(c in to_byte for c in piece)}
    for piece in added:
        ranks.pop(piece.encode(), None)
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    coder = tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> bytes:
        return array("I", coder.encode_ordinary(text)).tobytes()

    first, later = WordIds(encode, ""), WordIds(encode, " ")

    def encode_by_word(text: str) -> bytes:
        if not text:
            return b""
        head, *rest = text.split(" ")
        ids = [first[head], *map(later.__getitem__, rest)]
        return encode(text) if None in ids else b"".join(ids)

    if not added:
        return encode_by_word
    # The longest of the tokens that begin at a place counts.
    split = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")").split

    def encode_with_added(text: str) -> bytes:
        if not any(token in text for token in added):
            return encode_by_word(text)
        return b"".join(added[part] if i % 2 else encode_by_word(part) for i, part in enumerate(split(text)))

    return encode_with_added


class Packer:
    """Bounded-space best-fit packing with a fixed number of open windows.

    A piece goes to the fullest window that still has room for it.  If none
    has, the fullest window is closed: up to ``slack`` unused places stay as
    padding, a larger gap is filled with the beginning of the piece.
    """

    def __init__(self, window: int, open_windows: int, slack: int, first_id: int):
        self.window, self.limit, self.slack, self.next_id = window, open_windows, slack, first_id
        self.open: list[list] = []  # [places used, pieces]

    def close(self, pieces: list) -> Iterator[tuple]:
        sequence, offset = self.next_id, 0
        self.next_id += 1
        for doc, start, ids, total in pieces:
            yield doc, start, len(ids) // 4, ids, total, sequence, offset
            offset += len(ids) // 4

    def add(self, doc, start: int, ids: bytes, total: int) -> Iterator[tuple]:
        size = 4 * self.window
        while len(ids) >= size:
            yield from self.close([(doc, start, ids[:size], total)])
            ids, start = ids[size:], start + self.window
        if not ids:
            return
        n = len(ids) // 4
        fits = [w for w in self.open if w[0] + n <= self.window]
        if fits:
            best = max(fits, key=lambda w: w[0])
            best[0] += n
            best[1].append((doc, start, ids, total))
            return
        if len(self.open) >= self.limit:
            fullest = max(self.open, key=lambda w: w[0])
            self.open.remove(fullest)
            room = self.window - fullest[0]
            if room > self.slack:
                fullest[1].append((doc, start, ids[:4 * room], total))
                ids, start = ids[4 * room:], start + room
            yield from self.close(fullest[1])
        self.open.append([len(ids) // 4, [(doc, start, ids, total)]])

    def leftovers(self) -> Iterator[tuple]:
        for _, pieces in self.open:
            yield from self.close(pieces)
        self.open = []

    def merged_leftovers(self) -> Iterator[tuple]:
        """The open windows poured together; only the last stays short."""
        row, used = [], 0
        for _, pieces in sorted(self.open, key=lambda w: -w[0]):
            for doc, start, ids, total in pieces:
                while ids:
                    take = min(len(ids) // 4, self.window - used)
                    row.append((doc, start, ids[:4 * take], total))
                    ids, start, used = ids[4 * take:], start + take, used + take
                    if used == self.window:
                        yield from self.close(row)
                        row, used = [], 0
        if row:
            yield from self.close(row)
        self.open = []


def batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 2048, end_id: int = 1, open_windows: int = 32, slack: int = 24,
                   merge_tasks: int = 8) -> DataFrame:
    """Pack every document into sequences of at most ``window`` tokens.

    A document is the ids of its whole text, then ``end_id``; a null or empty
    text is ``end_id`` alone.  Each task packs its own rows with a fixed number
    of open windows; what is still open at its end is merged with the leftovers
    of up to ``merge_tasks`` tasks, so one sequence per such set stays short.

    Returns one row per piece: the id column, ``start`` (the document's ids
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence.
    Repeated rows are packed as often as they occur; other columns are ignored.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    end = int(end_id).to_bytes(4, "little")
    key = docs.select(F.col(id_col).alias("doc")).schema["doc"].dataType
    piece = T.StructType([
        T.StructField("doc", key), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    flagged = T.StructType([*piece, T.StructField("open", T.BooleanType())])

    from pyspark.sql.pandas.types import to_arrow_schema
    piece_arrow, flagged_arrow = to_arrow_schema(piece), to_arrow_schema(flagged)

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(tokenizer_file)
        packer = Packer(window, open_windows, slack, TaskContext.get().partitionId() << TASK_SHIFT)

        def rows():
            for part in parts:
                for i in range(0, part.num_rows, 256):
                    some = part.slice(i, 256)
                    for doc, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                        ids = encode(text or "") + end
                        for row in packer.add(doc, 0, ids, len(ids) // 4):
                            yield *row, False
            for row in packer.leftovers():
                yield *row, True

        yield from batches(rows(), flagged_arrow)

    def merge(keys: tuple, part: pa.Table) -> pa.Table:
        packer = Packer(window, open_windows, slack, MERGED + (keys[0].as_py() << TASK_SHIFT))
        columns = {name: part.column(name).to_pylist() for name in piece.names}
        pieces = sorted(zip(*columns.values()), key=lambda r: (-r[2], r[5], r[6]))
        out = [row for doc, start, _, ids, total, _, _ in pieces for row in packer.add(doc, start, ids, total)]
        out += packer.merged_leftovers()
        return pa.Table.from_batches(batches(iter(out), piece_arrow), piece_arrow)

    text = F.col(text_col).cast("string")
    pieces = stored(docs.select(F.col(id_col).alias("doc"), text.alias("text")).mapInArrow(pack, flagged), "packed")
    task_set = F.shiftright("sequence_id", TASK_SHIFT + merge_tasks.bit_length() - 1)
    leftover = pieces.where("open").drop("open").groupBy(task_set.alias("tasks")).applyInArrow(merge, piece)
    return pieces.where(~F.col("open")).drop("open").unionByName(leftover).withColumnRenamed("doc", id_col)
