"""Byte-level BPE against the tiktoken library, and back to the text."""

import base64
import hashlib
import sys
import unicodedata

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hoverpoint.llm.byte_tokens import PART, PIECE, ByteTokenizer, PerfectHash, decode_ids, encode_texts, rank_file, token_digests
from hoverpoint.llm.tables import documents


def library():
    with open(rank_file(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PIECE, mergeable_ranks=ranks, special_tokens={})


LIBRARY, OURS = library(), ByteTokenizer(rank_file())


def test_perfect_hash_is_minimal_and_knows_strangers():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 50_000, np.uint64))
    index = PerfectHash(keys)
    assert sorted(index.find(keys)) == list(range(len(keys)))
    assert (index.find(keys ^ np.uint64(1 << 63)) == -1).all()
    assert len(PerfectHash(keys[:0]).find(keys[:0])) == 0


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs", "Cn"]) | st.sampled_from(" \n\t'stremvld0aB  \x1c")), max_size=4))
def test_ids_equal_the_library(texts):
    ids, edges = OURS.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(edges, edges[1:])] == [LIBRARY.encode_ordinary(t) for t in texts]


def test_every_character_is_split_as_in_the_library():
    every = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    texts = [f"a{c}1{c} {c}{c}" for c in every]
    ids, edges = OURS.encode(texts)
    different = [c for c, t, a, b in zip(every, texts, edges, edges[1:]) if ids[a:b].tolist() != LIBRARY.encode_ordinary(t)]
    assert [c for c in different if unicodedata.category(c) != "Cn"] == [], (len(different), sys.version)


def test_long_texts_are_cut_between_pieces(spark, make_docs):
    words = "It's  two\n\n spaces,　and 12345 more…   "
    texts = [words * (3 * PART // len(words)), "ab" * 40_000 + " " * 5000 + "c", "ñandú" * 3, None, "", " ", "<|endoftext|>"]
    got = decode_ids(encode_texts(make_docs(texts), rank_file()), rank_file()).orderBy("doc_id").collect()
    for r, text in zip(got, texts, strict=True):
        assert r.ids == LIBRARY.encode_ordinary(text or "")
        assert bytes(r.decoded).decode() == (text or "") and r.text == text and r.drop == 7


def test_tables_without_rows_and_columns_with_the_same_names(spark, make_docs):
    docs = make_docs(["a b"]).selectExpr("*", "'x' AS ids", "'y' AS decoded")
    both = decode_ids(encode_texts(docs, rank_file()), rank_file())
    assert both.select("ids", "decoded").first() == (LIBRARY.encode_ordinary("a b"), b"a b")
    assert decode_ids(encode_texts(docs.limit(0), rank_file()), rank_file()).count() == 0


def test_landed_documents(spark, tables):
    texts = {r.doc_id: r.text or "" for r in documents(spark, tables).collect()}
    rows = token_digests(spark, tables).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = LIBRARY.encode_ordinary(texts[r.doc_id])
        digest = lambda b: hashlib.sha256(b).hexdigest()
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(",".join(map(str, ids)).encode()), digest(texts[r.doc_id].encode()))
