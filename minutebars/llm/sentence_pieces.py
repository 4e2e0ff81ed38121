"""Encoding text with a SentencePiece model and decoding it again."""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
BITS = 20
WORDS_KEPT = 1_000_000
LONGEST_KEPT = 64  # characters; with the number of words, this bounds what is kept
AT_ONCE = 20_000
STRETCH = 32  # characters of a long word that are done in one go
LONG_AT_ONCE = 250_000  # characters; bounds memory


def hashes(chars: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of equally long words, the empty one first."""
    out = np.zeros((chars.shape[0], chars.shape[1] + 1), np.uint64)
    for i in range(chars.shape[1]):
        out[:, i + 1] = out[:, i] * BASE + chars[:, i] + np.uint64(1)
    return out


def mixed(key: np.ndarray) -> np.ndarray:
    """Hashes whose highest bits are spread even for single characters."""
    return (key ^ key >> np.uint64(32)) * BASE


def characters(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.uint64)


class Pieces:
    """A SentencePiece BPE model as sorted arrays.

    Pieces are numbered by the order in which training merged them; single
    characters come first.  ``left`` and ``right`` are the two pieces that a
    piece is merged from.  Characters without a piece become byte pieces.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        plain.sort(key=lambda i: (len(model.id_to_piece(i)) > 1, -model.get_score(i), i))
        text = [model.id_to_piece(i) for i in plain]
        order = {t: n for n, t in enumerate(text)}
        self.singles = sum(len(t) == 1 for t in text)
        self.unknown = len(text)
        self.ids = np.array([*plain, -1])
        self.left, self.right = np.zeros((2, len(text) + 1), np.int64)
        self.own = np.ones(len(text) + 1, bool)  # merging the piece's characters gives the piece
        for n, t in enumerate(text):
            parts = list(t)
            while len(parts) > 1:
                pairs = [order.get(a + b, len(text)) for a, b in zip(parts, parts[1:])]
                first = min(pairs)
                if first == len(text):
                    break
                at = pairs.index(first)
                self.left[n], self.right[n] = order.get(parts[at], 0), order.get(parts[at + 1], 0)
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.own[n] = len(parts) == 1
        self.lengths = np.array([*map(len, text), 1])
        self.longest = int(self.lengths.max())
        self.powers = np.cumprod(np.r_[np.uint64(1), np.full(self.longest, BASE)], dtype=np.uint64)
        self.hash = np.array([*(int(hashes(characters([t]))[0, -1]) for t in text), 0], np.uint64)
        by_hash = np.argsort(mixed(self.hash[:-1]))
        keys = self.hash[by_hash]
        heads = mixed(keys) >> np.uint64(64 - BITS)
        self.first = np.full(1 << BITS, -1, np.int32)  # of the sorted keys whose mixed hash begins so
        self.first[heads[::-1]] = np.arange(len(keys))[::-1]
        self.run = int(np.unique(heads, return_counts=True)[1].max())
        self.keys, self.numbers = np.r_[keys, np.zeros(self.run, np.uint64)], np.r_[by_hash, np.full(self.run, -1)]
        self.inside_words = not any(SPACE in t.lstrip(SPACE) for t in text)
        self.bytes = {i: t.replace(SPACE, " ").encode() for i, t in zip(plain, text)}
        self.bytes |= {i: bytes([b]) for b, i in self.byte_ids.items()}

    def find(self, key: np.ndarray) -> np.ndarray:
        """The numbers of the pieces with these hashes, or -1."""
        out = np.full(len(key), -1)
        at = self.first[mixed(key) >> np.uint64(64 - BITS)]
        rows = np.flatnonzero(at >= 0)
        at, key = at[rows], key[rows]
        for _ in range(self.run):
            same = self.keys[at] == key
            out[rows[same]] = self.numbers[at[same]]
            rows, at, key = rows[~same], at[~same] + 1, key[~same]
        return out

    def side_by_side(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging would leave pieces ``a`` and ``b`` as neighbours.

        It would not if, at any moment of their making, the two parts that touch
        could merge before either goes on to merge with its other side.  The
        moments are visited backwards; of equal merges the left one comes first.
        """
        fine = np.ones(len(a), bool)
        rows = np.flatnonzero((a != self.unknown) & (b != self.unknown))
        a, b, until = a[rows], b[rows], np.full(len(rows), len(self.ids))
        while len(rows):
            length = self.lengths[b]
            joined = self.find(self.hash[a] * self.powers[length] + self.hash[b])
            clash = (joined >= 0) & (joined < until)
            fine[rows[clash]] = False
            go = ~clash & (np.maximum(a, b) >= self.singles)
            rows, a, b = rows[go], a[go], b[go]
            later = a > b
            until = np.where(later, a, b + 1)
            a, b = np.where(later, self.right[a], a), np.where(later, b, self.left[b])
        return fine

    def endings(self, chars: np.ndarray) -> np.ndarray:
        """By length, row and position: the piece of that length that ends there, or -1."""
        prefix = hashes(chars)
        count, n = chars.shape
        out = np.full((min(n, self.longest) + 1, count, n + 1), -1, np.int32)
        for length in range(1, len(out)):
            piece = self.find((prefix[:, length:] - prefix[:, :-length] * self.powers[length]).ravel())
            if length == 1:
                piece[piece < 0] = self.unknown
            piece[~self.own[piece]] = -1
            out[length, :, length:] = piece.reshape(count, -1)
        return out

    def advance(self, ends_here: np.ndarray, back: np.ndarray, begin: int, earliest: int) -> None:
        """Viterbi over rows that advance together: fills ``back`` after ``begin``
        with the last piece of the best way to each position.  Pieces start at
        ``earliest`` or later.

        That piece is the one that can stand beside the last piece of the best
        way before it; merging leaves exactly one such.
        """
        used = (ends_here >= 0).any(1)
        for end in range(begin + 1, back.shape[1]):
            open_ = np.arange(len(back))
            for length in np.flatnonzero(used[:end - earliest + 1, end])[::-1]:
                piece = ends_here[length, open_, end]
                hit = np.flatnonzero(piece >= 0)
                hit = hit[self.side_by_side(back[open_[hit], end - length], piece[hit])]
                back[open_[hit], end] = piece[hit]
                left = np.ones(len(open_), bool)
                left[hit] = False
                open_ = open_[left]
                if not len(open_):
                    break

    def segment(self, words: list[str], width: int) -> np.ndarray:
        """For each of the words, filled up to ``width``, the number of the piece
        that ends at each character, or -1 where none does."""
        back = np.full((len(words), width + 1), self.unknown)  # anything can stand beside it
        self.advance(self.endings(characters([w.ljust(width, "\0") for w in words])), back, 0, 0)
        path = np.full((len(words), width), -1)
        at, rows = np.fromiter(map(len, words), np.int64, len(words)), np.arange(len(words))
        while len(rows):
            piece = back[rows, at]
            path[rows, at - 1] = piece
            at = at - self.lengths[piece]
            rows, at = rows[at > 0], at[at > 0]
        return path

    def segment_long(self, words: list[str]) -> Iterator[np.ndarray]:
        """The same for long words, one by one.

        They are cut into stretches that advance together, each as if a word began
        there.  The best way to a position depends only on the last few positions
        before it, so a stretch whose predecessor ends otherwise than assumed is
        done again from there, until all fit together.
        """
        before = self.longest
        width = max(STRETCH, before + 1)
        filled = [w.ljust(-(-len(w) // width) * width, "\0") for w in words]
        text = characters(["\0" * before + "".join(filled)])[0]
        starts = np.cumsum([0, *(len(w) // width for w in filled)])
        total = int(starts[-1])
        best = np.empty((total, width), np.int32)
        last = np.full(before + 1, self.unknown)
        for low in range(0, total, LONG_AT_ONCE // width):
            rows = np.arange(low, min(total, low + LONG_AT_ONCE // width))
            chars = text[rows[:, None] * width + np.arange(before + width)]
            begins = np.isin(rows, starts)
            chars[begins, :before] = 0
            ends_here = self.endings(chars)
            back = np.full((len(rows), before + width + 1), self.unknown)
            self.advance(ends_here, back, before, before)
            again = np.flatnonzero(~begins)
            done = {}  # repeated characters can need one pass a stretch, but soon repeat these
            while len(again):
                given = np.where((again > 0)[:, None], back[again - 1, width:], last)
                some = np.c_[given, np.full((len(again), width), self.unknown)]
                keys = [a.tobytes() + b.tobytes() for a, b in zip(given, chars[again])]
                new = [i for i, key in enumerate(keys) if key not in done]
                if new:
                    fresh = some[new]
                    self.advance(ends_here[:, again[new]], fresh, before, 0)
                    done |= zip(map(keys.__getitem__, new), fresh)
                some = np.stack([done[key] for key in keys])
                changed = (some[:, width:] != back[again, width:]).any(1)
                back[again] = some
                again = again[changed] + 1
                again = again[again < len(rows)]
                again = again[~begins[again]]
            best[rows], last = back[:, before + 1:], back[-1, width:]
        lengths = self.lengths.tolist()
        for word, start in zip(words, starts.tolist()):
            back = best[start:start - (-len(word) // width)].ravel()
            path, at, pieces = np.full(len(word), -1), len(word), back.tolist()
            ends = []
            while at > 0:
                ends.append(at - 1)
                at -= lengths[pieces[at - 1]]
            path[ends] = back[ends]
            yield path

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word, as little-endian unsigned 32-bit integers."""
        by_length = defaultdict(list)
        for w in words:
            # Few words are long: those share the next power of two.
            by_length[len(w) if len(w) <= 32 else 1 << (len(w) - 1).bit_length()].append(w)
        long = [w for length in list(by_length) if length > STRETCH for w in by_length.pop(length)]
        out = {}
        for word, path in zip(long, self.segment_long(long)):
            used = path[path >= 0]
            out[word] = self.with_bytes(word, path) if (used == self.unknown).any() else self.ids[used].astype("<u4").tobytes()
        for length, same in by_length.items():
            step = max(1, min(AT_ONCE, 250_000 // length))
            for i in range(0, len(same), step):
                part = same[i:i + step]
                path = self.segment(part, length)
                used = path >= 0
                ids = self.ids[path[used]]
                ends = np.cumsum(used.sum(1))
                data = ids.astype("<u4").tobytes()
                odd = set(np.flatnonzero((path == self.unknown).any(1)).tolist())
                start = 0
                for k, (word, end) in enumerate(zip(part, ends.tolist())):
                    out[word] = self.with_bytes(word, path[k]) if k in odd else data[4 * start:4 * end]
                    start = end
        return out

    def with_bytes(self, word: str, path: np.ndarray) -> bytes:
        ids = array("I")
        for char, piece in zip(word, path.tolist()):
            if piece == self.unknown:
                ids.extend(self.byte_ids[b] for b in char.encode())
            elif piece >= 0:
                ids.append(int(self.ids[piece]))
        return ids.tobytes()

    def split(self, text: str) -> list[str]:
        """Parts that no piece reaches across."""
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        if not self.inside_words:
            return [marked] if marked else []
        return re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", marked)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes.__getitem__, array("I", ids))).decode("utf-8", "replace")[1:]


def encode_texts(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The piece ids of every whole text.

    Returns the id column, ``ids`` (little-endian unsigned 32-bit integers),
    ``n_ids``, and ``decoded``: the text that the ids give back.  Null and empty
    texts have no ids.  The text mark for spaces (U+2581) decodes as a space.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces(model_file))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = rows.select("id", F.lit(b"").alias("ids"), F.lit(0).cast("long").alias("n_ids"), F.lit("").alias("decoded")).schema

    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(schema)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = pieces.value, {}
        for part in parts:
            for i in range(0, part.num_rows, 2_000):
                some = part.slice(i, 2_000)
                texts = [model.split(t or "") for t in some.column(1).to_pylist()]
                if len(known) > WORDS_KEPT:
                    known.clear()
                new = model.encode_words(list({w for t in texts for w in t if w not in known}))
                known.update(new)
                ids = [b"".join(map(known.__getitem__, t)) for t in texts]
                for word in new:
                    if len(word) > LONGEST_KEPT:
                        del known[word]
                yield pa.RecordBatch.from_arrays([
                    some.column(0), pa.array(ids, arrow.field("ids").type), pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(map(model.decode, ids), arrow.field("decoded").type, size=len(ids))], schema=arrow)

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
