"""Packing tokenized documents into training sequences in their given order."""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from hoverpoint.llm.tables import documents
from hoverpoint.llm.words import process_wide, slices, text_bytes, word_hashes, word_spans

#: Closes every document.
END_ID = 2
#: A word that stands alone between the words of a list. It is a token of its own, which only the same character can give.
MARK = "\0"
#: Costs of a cut, in tokens of padding: between sentences, and inside one.
SENTENCE_CUT, WORD_CUT = 8, 200
#: Tokens after which a long sentence may be cut.
STRIDE = 64
#: Tokens packed at once, and words whose ids are remembered.
BLOCK_TOKENS, MOST_WORDS = 1 << 19, 1 << 20
#: New words tokenized in one text.
TEXT_WORDS = 256

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


class WordTokenizer:
    """Token ids of texts for a tokenizer that never joins anything across white space.

    It also has to fold A-Z itself. Each distinct word, told by its 64-bit hash, is tokenized
    once and then looked up.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        [self.mark] = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        #: What a text may not hold if its words are to be tokenized alone: the mark, and special tokens, which differ from the same words in capitals.
        self.apart = [MARK.encode(), *(t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values())]
        #: Ids of the tokens that end a word with a full stop, question or exclamation mark.
        self.stops = np.array([i for t, i in self.tokenizer.get_vocab().items() if t.endswith((".</w>", "!</w>", "?</w>"))], np.uint32)
        #: Hashes of known words in order, where each one's ids are listed, and the lists.
        self.hashes, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.begin, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _tokenize(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and where each word's end: many in one text with a mark after each."""
        texts = [f" {MARK} ".join([*words[k : k + TEXT_WORDS], ""]) for k in range(0, len(words), TEXT_WORDS)]
        new = np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        marks = np.flatnonzero(new == self.mark)
        return new[new != self.mark], marks - np.arange(len(marks))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by the end id, and where each text begins."""
        hashes, first = word_hashes(data, offsets, lower=True)
        text = data.tobytes()
        if any(held in text for held in self.apart):
            texts = [text[a:b].decode() for a, b in zip(offsets, offsets[1:])]
            found = [[*e.ids, END_ID] for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return np.concatenate(found).astype(np.uint32), np.concatenate([[0], np.cumsum([len(x) for x in found])])
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        inside = np.minimum(at, max(0, len(self.hashes) - 1))
        new = np.flatnonzero(self.hashes[inside] != distinct) if len(self.hashes) else np.arange(len(distinct))
        place = self.place[inside] if len(self.hashes) else np.zeros(len(distinct), np.int64)
        begin, ids = self.begin, self.ids
        if len(new):
            starts, ends, _ = word_spans(data, offsets)
            found, word_ends = self._tokenize([text[a:b].decode() for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist())])
            place[new] = len(begin) - 1 + np.arange(len(new))
            begin, ids = np.concatenate([begin, len(ids) + word_ends]), np.concatenate([ids, found])
            if len(self.hashes) < MOST_WORDS:  # later words are tokenized anew each time
                self.hashes, self.place = np.insert(self.hashes, at[new], distinct[new]), np.insert(self.place, at[new], place[new])
                self.begin, self.ids = begin, ids
        which = place[which]
        sizes = begin[which + 1] - begin[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = ids[np.arange(ends[-1]) + np.repeat(begin[which] - ends[:-1], sizes)]
        edges = ends[first]
        return np.insert(ids, edges[1:], END_ID).astype(np.uint32), edges + np.arange(len(edges))


def best_cuts(places: np.ndarray, costs: np.ndarray, size: int) -> list[int]:
    """Choose where sequences end, at the least total of padding and cut costs.

    `places` ascends from 0, in steps of `size` at most. Every sequence but the last, which
    is left open, ends at a chosen place. The best way to reach a place comes from the
    least (cost so far + place) among the places in reach, which a monotone queue keeps at its head.
    """
    if places[-1] <= size:
        return []
    where, price, best, back = places.tolist(), costs.tolist(), [0.0], [0]
    queue = deque([(0.0, 0)])
    for j in range(1, len(where)):
        here = where[j]
        while where[queue[0][1]] < here - size:
            queue.popleft()
        key, i = queue[0]
        cost = key + size - here + price[j]
        best.append(cost)
        back.append(i)
        while queue and queue[-1][0] >= cost + here:
            queue.pop()
        queue.append((cost + here, j))
    first = int(np.searchsorted(places, where[-1] - size))
    j = min(range(max(1, first), len(where)), key=lambda j: best[j] + where[j])
    cuts = []
    while j:
        cuts.append(where[j])
        j = back[j]
    return cuts[::-1]


def _places(ids: np.ndarray, edges: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, and what each cut costs."""
    cost = np.full(len(ids) + 1, np.inf)
    cost[::STRIDE] = WORD_CUT
    cost[1:][np.isin(ids, stops)] = SENTENCE_CUT
    cost[edges] = 0
    cost[0] = cost[-1] = 0
    places = np.flatnonzero(np.isfinite(cost))
    return places, cost[places]


def _packer(path: str, size: int):
    """Arrow function: the documents of a partition, in order, to pieces of sequences."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer = process_wide(WordTokenizer, path)
        sequence = TaskContext.get().partitionId() << 33
        ids, docs = np.zeros(0, np.uint32), np.zeros((0, 3), np.int64)  # docs: id, begin in ids, tokens

        def pieces(cuts: list[int]) -> pa.RecordBatch:
            """The stream up to the last cut; what lies behind it stays for later."""
            nonlocal ids, docs, sequence
            ends = docs[:, 1] + docs[:, 2]
            edges = np.unique(np.concatenate([[0], cuts, ends[(ends > 0) & (ends < cuts[-1])]])).astype(np.int64)
            begin, length = edges[:-1], np.diff(edges)
            of, at = np.searchsorted(ends, begin, "right"), np.searchsorted(cuts, begin, "right")
            crc = [zlib.crc32(ids[a : a + n].astype("<u4").tobytes()) for a, n in zip(begin.tolist(), length.tolist())]
            out = [docs[of, 0], begin - docs[of, 1], length, np.array(crc, np.int64), docs[of, 2], sequence + at, begin - np.concatenate([[0], cuts])[at].astype(np.int64)]
            sequence += len(cuts)
            ids, docs = ids[cuts[-1] :], docs[ends > cuts[-1]] - [0, cuts[-1], 0]
            return pa.RecordBatch.from_arrays(list(map(pa.array, out)), ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in slices(offsets):
                new, edges = tokenizer.encode(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                docs = np.concatenate([docs, np.stack([batch.column("doc_id").slice(a, b - a).fill_null(-1).to_numpy(), edges[:-1] + len(ids), np.diff(edges)], axis=1)])
                ids = np.concatenate([ids, new])
                if len(ids) >= BLOCK_TOKENS:
                    yield pieces(best_cuts(*_places(ids, docs[1:, 1][docs[1:, 1] > 0], tokenizer.stops), size))
        if len(ids) > size:
            yield pieces(best_cuts(*_places(ids, docs[1:, 1][docs[1:, 1] > 0], tokenizer.stops), size))
        if len(ids):  # what stayed open is the partition's last sequence
            yield pieces([len(ids)])

    return pack


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 4096) -> DataFrame:
    """Pack the token stream of all documents, in row order, into sequences of at most `size` tokens.

    Returns the pieces: doc_id, start (its document's ids before it), length, ids_crc32,
    doc_tokens, sequence_id and offset in the sequence. Each row of `docs` counts as a
    document of its own, repeats included; a null text is a lone end id; a null doc_id is given as -1.
    Other columns are ignored.

    A dynamic program chooses the sequence ends among document, sentence and, at a high
    cost, word boundaries. Every input partition is packed on its own, so nothing is
    shuffled and the order that an earlier step chose holds.
    """
    return docs.select("doc_id", "text").mapInArrow(_packer(tokenizer_path, size), PIECES)


def word_tokenizer(folder: str | None = None) -> str:
    """The tokenizer file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(documents(spark, data_dir), word_tokenizer())


def pack_mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The given documents packed into sequences of 4096 tokens."""
    return pack_documents(docs, word_tokenizer())
