"""SentencePiece encoding as a relational lattice, and decoding.

Texts are cut into words at places that no piece of the vocabulary spans, so each distinct
word of a slice of documents is encoded once.  Its substrings are joined to the piece table and
grouped into the word's lattice: every piece that could stand at every position.  A Spark
``aggregate`` then folds the lattice.  For a byte-pair model, whose pieces are ranked by merge
order, the fold applies the merges by rank; a best path by summed scores would give other ids
than the model's own.

All of it stays within the partition that holds the documents: nothing is shuffled or stored,
however often a word occurs.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formfold.session import ship_package
from formfold.sources.tables import read_table

SPACE = "▁"
#: Longest word, in characters, whose boundaries fit the fold's bit mask.  Longer ones are merged
#: by :meth:`PieceModel.encode_word`, to the same result.
LATTICE_CHARS = 60
#: Bytes of text that share one encoding of a word.
SLICE_BYTES = 1 << 19
#: Characters of distinct words whose substrings are joined to the piece table at a time.
JOINED_CHARS = 1 << 16


@dataclass(frozen=True)
class PieceModel:
    """Pieces of a byte-pair SentencePiece model: text to (id, rank), best rank first."""

    pieces: dict[str, tuple[int, int]]
    byte_ids: tuple[int, ...]

    @classmethod
    def load(cls, path: str) -> PieceModel:
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        size = sp.vocab_size()
        byte_ids = tuple(i for i in range(size) if sp.is_byte(i))
        usual = [i for i in range(size)
                 if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        ranked = sorted(usual, key=lambda i: (-sp.get_score(i), i))
        pieces = {sp.id_to_piece(i): (i, rank) for rank, i in enumerate(ranked)}
        if len(byte_ids) != 256 or any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the model must fall back to bytes and keep pieces within words")
        model = cls(pieces, byte_ids)
        for piece in pieces:
            model.encode_word(piece)  # raises if merges don't follow the ranks
        return model

    @cached_property
    def word_pattern(self) -> re.Pattern:
        """Words with the spaces before them.  ASCII characters that stand in no longer piece
        are words of their own."""
        inside = {c for p in self.pieces if len(p) > 1 for c in p}
        alone = "".join(re.escape(chr(c)) for c in range(128) if c != 32 and chr(c) not in inside)
        return re.compile(f"[{alone}]| *[^ {alone}]+| +" if alone else " *[^ ]+| +")

    def words(self, text: str) -> list[str]:
        return self.word_pattern.findall(" " + text.replace(SPACE, " ")) if text else []

    def encode_word(self, word: str) -> list[int]:
        """Merge neighbours, best piece first and leftmost among equals, until none is left.

        Merges must come in the order of their ranks, which lets a single pass over a lattice
        find them.  What is merged into a piece lies within it, so a model whose pieces all
        keep that order keeps it for every word.
        """
        parts = list(word.replace(" ", SPACE))
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                both = parts[i] + parts[after[i]]
                if both in self.pieces:
                    heapq.heappush(heap, (self.pieces[both][1], i, both))

        for i in range(len(parts) - 1):
            offer(i)
        last = 0
        while heap:
            rank, i, both = heapq.heappop(heap)
            if not parts[i] or after[i] >= len(parts) or parts[i] + parts[after[i]] != both:
                continue
            if rank < last:
                raise ValueError(f"the model merges {both!r} after a piece of lower rank")
            last = rank
            gone = after[i]
            parts[i], parts[gone], after[i] = both, "", after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [i for p in parts if p for i in (
            [self.pieces[p][0]] if p in self.pieces else [self.byte_ids[b] for b in p.encode()])]

    @cached_property
    def _prefixes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The piece table by prefix: sorted keys (prefix number, next character), the number of
        the prefix each key leads to, and the rank and id of each prefix that is a piece."""
        number = {"": 0}
        for size in range(1, max(map(len, self.pieces), default=0) + 1):
            for piece in self.pieces:
                if len(piece) >= size:
                    number.setdefault(piece[:size], len(number))
        rank, ids = np.full((2, len(number)), -1, np.int64)
        for piece, (id_, at) in self.pieces.items():
            rank[number[piece]], ids[number[piece]] = at, id_
        space = {ord(SPACE): " "}
        keys = np.array([number[p[:-1]] << 21 | ord(p[-1].translate(space)) for p in number if p], np.int64)
        order = np.argsort(keys)
        return keys[order], order + 1, rank, ids

    def _longer(self, prefix: np.ndarray, char: np.ndarray) -> np.ndarray:
        """Join prefixes and their next characters to the piece table; 0 where nothing matches."""
        keys, leads_to, *_ = self._prefixes
        wanted = prefix << 21 | char
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, leads_to[at], 0)

    def edges(self, chars: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of two or more characters in words that stand end to end in ``chars``.

        Gives each edge's word, first character in ``chars`` and length, by word, then rank,
        then place.  Substrings grow by one character per join and drop out as soon as no piece
        begins with them.  Words have up to 63 characters, and ``chars`` fewer than 131,072.
        """
        ranks = self._prefixes[2]
        word = np.repeat(np.arange(len(sizes)), sizes)
        stop = np.cumsum(sizes)[word]
        start = np.arange(len(chars))
        prefix = self._longer(np.zeros(len(chars), np.int64), chars)
        found, size = [np.empty((3, 0), np.int64)], 1
        while len(start):
            more = (prefix > 0) & (start + size < stop[start])
            start = start[more]
            prefix = self._longer(prefix[more], chars[start + size])
            size += 1
            at = start[ranks[prefix] >= 0]
            found.append(np.array([at, np.full(len(at), size), ranks[prefix][ranks[prefix] >= 0]]))
        at, length, rank = np.concatenate(found, axis=1)
        # Word (by its end), rank, place and length in one number sort much faster than apart.
        edge = np.sort(stop[at] << 44 | rank << 23 | at << 6 | length)
        at = edge >> 6 & (1 << 17) - 1
        return word[at], at, edge & 63

    def ids_of(self, chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The ids of the pieces at ``starts``; -1 for a character outside the vocabulary."""
        prefix = np.zeros(len(starts), np.int64)
        for size in range(lengths.max(initial=0)):
            longer = np.flatnonzero(lengths > size)
            prefix[longer] = self._longer(prefix[longer], chars[starts[longer] + size])
        return self._prefixes[3][prefix]

    @cached_property
    def _bytes(self) -> tuple[np.ndarray, np.ndarray]:
        texts = {i: p.replace(SPACE, " ").encode() for p, (i, _) in self.pieces.items()}
        texts |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        texts = [texts.get(i, b"") for i in range(max(texts) + 1)]
        return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of ids, without the space that encoding puts first."""
        data, at = self._bytes
        length = at[ids + 1] - at[ids]
        offset = np.repeat(at[ids] - np.append(0, np.cumsum(length)[:-1]), length) if len(ids) else ids
        return data[offset + np.arange(len(offset))].tobytes()[1:]


#: Boundaries left in each word of ``lattices``, as bits.  An edge is the mask of the boundaries
#: inside its piece.  With both ends and one boundary inside still there, it is the next merge.
FOLD = """transform(lattices, edges -> aggregate(edges, -1L, (cuts, inner) ->
    if(bit_count(cuts & inner) = 1
       and (~cuts & (shiftleft(inner, 1) | shiftright(inner, 1)) & ~inner) = 0,
       cuts & ~inner, cuts)))"""


def _lattice_row(model: PieceModel, ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
    """One slice of documents: its texts, which word stands where, and the words' lattices."""
    number: dict[str, int] = {}
    uses = [np.array([number.setdefault(w, len(number)) for w in model.words(t.decode(errors="replace"))],
                     np.int32) for t in texts]
    words = [w if len(w) <= LATTICE_CHARS else "" for w in number]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    chars = code_points("".join(words))
    begins = np.cumsum(sizes) - sizes
    counts, inner = [], []
    for own in np.split(np.arange(len(words)), np.flatnonzero(np.diff(begins // JOINED_CHARS)) + 1):
        first, last = (begins[own[0]], begins[own[-1]] + sizes[own[-1]]) if len(own) else (0, 0)
        word, at, length = model.edges(chars[first:last], sizes[own])
        counts.append(np.bincount(word, minlength=len(own)))
        inner.append(((1 << (length - 1)) - 1) << (at + first - begins[own][word] + 1))
    ends = np.cumsum(np.concatenate([[0], *counts])).astype(np.int32)
    lattices = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(inner)))
    return pa.RecordBatch.from_arrays(
        [pa.array([ids], pa.list_(pa.int64())), pa.array([texts], pa.list_(pa.binary())),
         pa.array([[u.tobytes() for u in uses]], pa.list_(pa.binary())),
         pa.array(["".join(words)]), pa.array([sizes.astype(np.uint8).tobytes()]),
         pa.array([[w for w in number if len(w) > LATTICE_CHARS]], pa.list_(pa.string())),
         pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), lattices)],
        names=["ids", "texts", "uses", "words", "sizes", "long_words", "lattices"])


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


def _word_ids(model: PieceModel, row: dict[str, pa.Scalar]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words of a slice, end to end, and how many each word has."""
    chars = code_points(row["words"].as_py())
    sizes = np.frombuffer(row["sizes"].as_buffer(), np.uint8).astype(np.int64)
    word = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(chars)) - (np.cumsum(sizes) - sizes)[word]
    starts = np.flatnonzero(row["cuts"].values.to_numpy()[word] >> place & 1)
    ids = model.ids_of(chars, starts, np.diff(starts, append=len(chars)))
    # A character outside the vocabulary becomes its UTF-8 bytes.
    other = chars[starts]
    n_ids = np.where(ids < 0, 1 + (other > 0x7F) + (other > 0x7FF) + (other > 0xFFFF), 1)
    flat = np.repeat(ids, n_ids)
    raw = "".join(map(chr, other[ids < 0])).encode()
    flat[flat < 0] = np.array(model.byte_ids)[np.frombuffer(raw, np.uint8)]
    counts = np.bincount(word[starts], n_ids, len(sizes)).astype(np.int64)
    merged = [model.encode_word(w) for w in row["long_words"].as_py()]
    if merged:
        longer, more = np.flatnonzero(sizes == 0), list(map(len, merged))
        flat = np.insert(flat, np.repeat(np.cumsum(counts)[longer], more), np.concatenate(merged))
        counts[longer] = more
    return flat, counts


def encode(docs: DataFrame, model: PieceModel, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``doc_id, ids, exact`` for every row of ``docs``.

    ``exact`` tells that decoding ``ids`` gives the text back; it is false only for texts that
    hold the model's own space mark or bytes that are not UTF-8.  A null or empty text has no
    ids.  Repeated rows are encoded alike, an empty table gives an empty one, and other columns
    of ``docs`` play no part, whatever their names.
    """
    ship_package(docs.sparkSession)
    model._prefixes  # built here once, and sent to the tasks with the model

    def to_lattices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for id_, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                ids.append(id_)
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= SLICE_BYTES:
                    yield _lattice_row(model, ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield _lattice_row(model, ids, texts)

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {c: batch[c][at] for c in batch.schema.names}
                flat, counts = _word_ids(model, row)
                begins = np.cumsum(counts) - counts
                out, exact = [], []
                for text, use in zip(row["texts"].values, row["uses"].values, strict=True):
                    own = np.frombuffer(use.as_buffer(), np.int32)
                    size = counts[own]
                    skipped = np.repeat(begins[own] - (np.cumsum(size) - size), size)
                    ids = flat[skipped + np.arange(len(skipped))]
                    out.append(ids.astype(np.int32))
                    exact.append(model.decode(ids) == text.as_py())
                ends = np.cumsum([0, *map(len, out)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [row["ids"].values, pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(out))),
                     pa.array(exact)], names=["doc_id", "ids", "exact"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(to_lattices, """ids array<long>, texts array<binary>, uses array<binary>,
            words string, sizes binary, long_words array<string>, lattices array<array<long>>""") \
        .withColumn("cuts", F.expr(FOLD)).drop("lattices") \
        .mapInArrow(to_ids, "doc_id long, ids array<int>, exact boolean")


def decode(rows: DataFrame, model: PieceModel, ids_col: str = "ids") -> DataFrame:
    """``rows`` with the column ``decoded``, the text of their ids; null ids give null."""
    ship_package(rows.sparkSession)

    @F.udf("string", useArrow=True)
    def text(ids):
        return None if ids is None else \
            model.decode(np.array(ids, dtype=np.int64)).decode(errors="replace")

    return rows.withColumn("decoded", text(ids_col))


def default_model() -> PieceModel:
    """The model ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    return PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, tables_dir: str,
                    model: PieceModel | None = None) -> DataFrame:
    """Token ids of every document."""
    return encode(read_table(spark, tables_dir, "documents"), model or default_model()) \
        .select("doc_id", F.size("ids").alias("n_tokens"), "ids", "exact")
