"""Byte-level BPE: texts to token ids and back."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoverpoint.llm.tables import documents
from hoverpoint.llm.words import mix, process_wide, slices, span_hashes, text_bytes

#: Splits a text into the pieces that are encoded separately; every character falls into one.
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text encoded at once: bytes of several texts, or characters of a long one.
PART = 1 << 18
#: Merged pieces that are remembered, and the longest of them in bytes.
MOST_PIECES, LONGEST_PIECE = 1 << 19, 64
#: Where the ranks of single bytes begin, behind those of all pairs.
BYTES = 1 << 16


class PerfectHash:
    """A minimal perfect hash: n known 64-bit keys to the places 0 to n - 1, without storing a key twice.

    Keys that are alone in their cell of the first table get their places there; the others try the next table.
    """

    def __init__(self, keys: np.ndarray):
        self.tables, placed = [], 0
        left = keys
        while len(left):
            cells = self._cells(left, len(self.tables), 2 * len(left))
            alone = np.bincount(cells, minlength=2 * len(left)) == 1
            self.tables.append(np.where(alone, placed + np.cumsum(alone) - 1, -1).astype(np.int32))
            placed += int(alone.sum())
            left = left[~alone[cells]]
        self.keys = np.zeros(len(keys), np.uint64)
        self.keys[self._places(keys)] = keys

    @staticmethod
    def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        places, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, table in enumerate(self.tables):
            places[open_] = table[self._cells(keys[open_], level, len(table))]
            open_ = open_[places[open_] < 0]
        return places

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1 for keys that aren't known."""
        places = self._places(keys)
        return np.where(self.keys[places] == keys, places, -1)


def merged(piece: bytes, ranks: dict[bytes, int], pairs: list[int]) -> list[int]:
    """Token ids of one piece: the neighbours with the lowest rank merge first, the leftmost of equals.

    `pairs` has the rank of every two bytes, or -1, and after them that of every single byte. The parts are linked
    through `after` and `before`. The heap holds rank and begin of each pair as one number, also of
    pairs that are gone; `joint` has the rank that each part and the next one have now.
    """
    n = len(piece)
    after, before = [*range(1, n + 1), n], [*range(-1, n)]
    ids = [pairs[BYTES + x] for x in piece]
    joint = [pairs[x << 8 | y] for x, y in zip(piece, piece[1:])]
    joint.append(-1)
    heap = [rank << 32 | i for i, rank in enumerate(joint) if rank >= 0]
    heapify(heap)
    find = ranks.get
    while heap:
        pair = heappop(heap)
        i, rank = pair & 0xFFFFFFFF, pair >> 32
        if joint[i] != rank:
            continue
        gone = after[i]
        end = after[i] = after[gone]
        ids[i], ids[gone], joint[gone], before[end] = rank, -1, -1, i
        if end < n:
            joint[i] = rank = find(piece[i : after[end]], -1)
            if rank >= 0:
                heappush(heap, rank << 32 | i)
        else:
            joint[i] = -1
        if i:
            left = before[i]
            joint[left] = rank = find(piece[left:end], -1)
            if rank >= 0:
                heappush(heap, rank << 32 | left)
    return [x for x in ids if x >= 0]


class Splitter:
    """Finds where the pieces of PIECE begin, in many texts at once."""

    def __init__(self):
        import regex

        every = "".join(map(chr, range(0x110000)))
        #: Of each character: 0 white space, 1 letter, 2 number, 3 other.
        self.kinds = np.full(len(every), 3, np.uint8)
        for kind, pattern in enumerate((r"\s+", r"\p{L}+", r"\p{N}+")):
            for run in regex.finditer(pattern, every):
                self.kinds[run.start() : run.end()] = kind
        #: A place that no piece goes beyond, so that a long text can be cut there.
        self.cut = regex.compile(r"(?<=\S)(?=\s)")

    def parts(self, text: str) -> Iterator[str]:
        """A text in parts of at least PART characters, cut where a piece ends in any case."""
        begin = 0
        while begin < len(text):
            cut = self.cut.search(text, begin + PART)
            end = cut.start() if cut else len(text)
            yield text[begin:end]
            begin = end

    def starts(self, text: str, edges: np.ndarray) -> np.ndarray:
        """Whether a piece begins at each character; `edges` has where joined texts begin."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        codes = np.append(codes, np.zeros(3, np.uint32))  # so that three characters can be looked ahead
        kinds = self.kinds[codes]
        edge = np.zeros(len(codes), bool)
        edge[edges] = edge[len(text) :] = True
        starts = edge.copy()
        starts[1:] |= kinds[1:] != kinds[:-1]
        # the last white space before something else is a piece, or part of the next one if it is a space
        after = np.flatnonzero((kinds[1:] > 0) & (kinds[:-1] == 0) & ~edge[1:]) + 1
        starts[after - 1] = True
        starts[after] = codes[after - 1] != 32
        # an apostrophe that begins a piece takes these letters along
        marks = np.flatnonzero((codes[:-3] == 39) & starts[:-3] & ~edge[1:-2])
        one, two = codes[marks + 1], codes[marks + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.isin(one << 8 | two, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]) & (two < 128) & ~edge[marks + 2]
        starts[marks[short | long] + 1] = False
        starts[marks[short] + 2] = starts[marks[long] + 3] = True
        return starts[: len(text)]


class ByteTokenizer:
    """A vocabulary of byte strings with their ranks, which are the token ids.

    A piece that is in the vocabulary is found by the perfect hash; any other is merged.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.splitter = Splitter()
        tokens = np.frombuffer(b"".join(self.ranks), np.uint8)
        ends = np.cumsum([len(t) for t in self.ranks])
        keys = span_hashes(tokens, np.concatenate([[0], ends[:-1]]), ends)
        self.index = PerfectHash(keys)
        self.ids = np.zeros(len(keys), np.int32)
        self.ids[self.index.find(keys)] = list(self.ranks.values())
        self.pairs = [self.ranks.get(bytes([x, y]), -1) for x in range(256) for y in range(256)] + [self.ranks[bytes([x])] for x in range(256)]
        #: Ids of pieces merged before, as the bytes of 32-bit numbers.
        self.known: dict[int, bytes] = {}

    def _merged(self, data: bytes, keys: list[int], begins: list[int], ends: list[int]) -> list[bytes]:
        """The ids of pieces that the vocabulary lacks, most of them known from earlier texts."""
        if len(self.known) > MOST_PIECES:
            self.known.clear()
        found = list(map(self.known.get, keys))
        for k, ids in enumerate(found):
            if ids is None and (ids := self.known.get(keys[k])) is None:
                ids = array("i", merged(data[begins[k] : ends[k]], self.ranks, self.pairs)).tobytes()
                if ends[k] - begins[k] <= LONGEST_PIECE:
                    self.known[keys[k]] = ids
            found[k] = ids
        return found

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's begin."""
        text = "".join(texts)
        data = text.encode()
        raw = np.frombuffer(data, np.uint8)
        begins = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        starts = np.flatnonzero(self.splitter.starts(text, begins))
        edges = np.append(np.flatnonzero((raw & 0xC0) != 0x80)[starts], len(raw))
        keys = span_hashes(raw, edges[:-1], edges[1:])
        places = self.index.find(keys)
        ids, sizes = self.ids[places], np.ones(len(places), np.int64)
        misses = np.flatnonzero(places < 0)
        more = self._merged(data, keys[misses].tolist(), edges[misses].tolist(), edges[misses + 1].tolist())
        sizes[misses] = np.fromiter(map(len, more), np.int64, len(more)) // 4
        ends = np.concatenate([[0], np.cumsum(sizes)])
        out = np.repeat(ids, sizes)
        out[np.repeat(places < 0, sizes)] = np.frombuffer(b"".join(more), np.int32)
        return out, ends[np.searchsorted(starts, begins)]


def _encoder(path: str):
    """Arrow function that adds the ids of `text` to each row."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = process_wide(ByteTokenizer, path)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in slices(offsets, PART):
                texts = [data[begin:end].tobytes().decode() for begin, end in zip(offsets[a:b], offsets[a + 1 : b + 1])]
                if b - a > 1:
                    ids, edges = tokenizer.encode(texts)
                else:
                    ids = np.concatenate([np.zeros(0, np.int32), *(tokenizer.encode([p])[0] for p in tokenizer.splitter.parts(texts[0]))])
                    edges = np.array([0, len(ids)])
                column = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, column], [*batch.schema.names, "ids"])

    return encode


def _decoder(path: str):
    """Arrow function that adds the bytes that `ids` stand for to each row."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(path, "rb") as lines:
            tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
        for batch in batches:
            texts = [b"".join([tokens[i] for i in ids.tolist()]) for ids in _lists(batch.column("ids"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return decode


def _lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The numbers of each row; none for a null."""
    values = column.values.to_numpy()
    begin, length = column.offsets.to_numpy(), column.value_lengths().fill_null(0).to_numpy()
    return (values[a : a + n] for a, n in zip(begin, length))


def _with(df: DataFrame, name: str, kind: T.DataType, function) -> DataFrame:
    rest = df.drop(name)
    return rest.mapInArrow(function, T.StructType([*rest.schema.fields, T.StructField(name, kind)]))


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """Add `ids`, the token ids of each `text` by the rank file at `path`, without special tokens.

    A null or empty text gets an empty list. All other columns stay; a column that is already called
    `ids` is replaced. Long texts are encoded in parts, whole. A piece without white space has to fit
    a task, with about 200 bytes for each of its own.
    """
    return _with(docs, "ids", T.ArrayType(T.IntegerType()), _encoder(path))


def decode_ids(tokens: DataFrame, path: str) -> DataFrame:
    """Add `decoded`, the bytes that each row's `ids` stand for; a null list gives no bytes.

    All other columns stay; a column that is already called `decoded` is replaced. An id that
    the rank file doesn't have is an error.
    """
    return _with(tokens, "decoded", T.BinaryType(), _decoder(path))


def rank_file(folder: str | None = None) -> str:
    """The rank file for many languages in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all landed documents, with digests of their ids and of the text that these give back."""
    path = rank_file()
    tokens = decode_ids(encode_texts(documents(spark, data_dir).select("doc_id", "text"), path).drop("text"), path)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
