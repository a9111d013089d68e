"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoverpoint.llm.tables import documents, packed, unpacked
from hoverpoint.llm.words import mix, slices, text_bytes

#: N-grams of 1 to 3 characters are told apart by hashes of so many bits.
GRAM_BITS = 18
#: N-grams in a profile.
PROFILE = 400
UNKNOWN = "und"
#: Lowest score of a text in a learned language. Of 2,499 texts in learned languages none scored below 0.42; of those
#: from 300 characters on whose language was left out of the profiles, 98 in 100 stayed below 0.35.
LEAST_SCORE = 0.35

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """For every code point, whether it is a letter."""
    if not _letters:
        _letters.append(np.array([chr(i).isalpha() for i in range(0x110000)]))
    return _letters[0]


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts, and the text each one comes from.

    Letters count in lower case; whatever lies between them becomes one blank, which n-grams may include.
    """
    code = np.frombuffer("\n".join(["", *((t or "").lower().replace("\n", " ") for t in texts), ""]).encode("utf-32-le", "replace"), np.uint32)
    row = np.cumsum(code == 10) - 1
    code = np.where(_is_letter()[code], code, 0).astype(np.uint64)
    stay = np.ones(len(code), bool)
    stay[1:] = (code[1:] > 0) | (code[:-1] > 0) | (row[1:] != row[:-1])
    code, row = code[stay], row[stay]
    found, rows = [], []
    for n in (1, 2, 3):
        gram = np.zeros(max(0, len(code) - n + 1), np.uint64)
        for k in range(n):
            gram = gram * np.uint64(0x110001) + code[k : k + len(gram)] + np.uint64(1)
        inside = (row[: len(gram)] == row[n - 1 :][: len(gram)]) & ((code[: len(gram)] > 0) | (code[n - 1 :][: len(gram)] > 0))
        found.append(mix(gram[inside]) >> np.uint64(64 - GRAM_BITS))
        rows.append(row[: len(gram)][inside])
    return np.concatenate(found).astype(np.int64), np.concatenate(rows)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: (text, lang) to counts of each language's n-grams in this partition."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for a, b in slices(text_bytes(batch.column("text"))[1]):
            found, rows = grams(batch.column("text").slice(a, b - a).to_pylist())
            for lang in set(langs[a:b]):
                seen = np.bincount(found[(langs[a:b] == lang)[rows]], minlength=1 << GRAM_BITS)
                counts[lang] = counts.get(lang, 0) + seen
    for lang, seen in counts.items():
        gram = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(seen[gram].astype(np.int64))], ["lang", "gram", "n"])


def language_profiles(docs: DataFrame) -> dict[str, list[int]]:
    """Each language's most frequent n-grams, the most frequent first, learned from text and lang.

    Counts cover all rows that have both. Only the profiles come to the driver: PROFILE numbers a language.
    """
    counts = docs.where("text is not null and lang is not null").select("text", "lang").mapInArrow(_count_grams, "lang string, gram long, n long")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", rank).where(F.col("rank") <= PROFILE)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def _classifier(profiles: dict[str, list[int]]):
    """Arrow function: add lang_pred and score to documents."""
    names = list(profiles)
    ranks = np.full((len(names), 1 << GRAM_BITS), 2 * PROFILE, np.int32)
    for k, name in enumerate(names):
        ranks[k, profiles[name]] = np.arange(len(profiles[name]))

    def judge(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        found, rows = grams(texts)
        own, counts = np.unique(rows << GRAM_BITS | found, return_counts=True)
        # Sorted as one number: by text, then the most frequent first, then by hash.
        own = np.sort((own >> GRAM_BITS << 55) + ((1 << 37) - 1 - counts << GRAM_BITS) + (own & (1 << GRAM_BITS) - 1))
        row, gram = own >> 55, own & (1 << GRAM_BITS) - 1
        rank = np.arange(len(own)) - np.searchsorted(row, np.arange(len(texts)))[row]
        row, gram, rank = (x[rank < PROFILE] for x in (row, gram, rank))
        apart = np.stack([np.bincount(row, np.minimum(np.abs(r[gram] - rank), PROFILE), len(texts)) for r in ranks], axis=1)
        size = np.bincount(row, minlength=len(texts))
        return np.where(size > 0, apart.argmin(1), -1), np.where(size > 0, 1 - apart.min(1) / np.maximum(1, size * PROFILE), 0)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for a, b in slices(text_bytes(batch.column("text"))[1]):
                for c in range(a, b, 256):
                    texts = batch.column("text").slice(c, min(256, b - c)).to_pylist()
                    found = judge(texts) if names else (np.full(len(texts), -1), np.zeros(len(texts)))
                    best.append(found[0])
                    score.append(found[1])
            lang = pa.array([names[i] if i >= 0 else UNKNOWN for i in np.concatenate(best)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, lang, pa.array(np.concatenate(score))], [*batch.schema.names, "lang_pred", "score"])

    return classify


def identify_language(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """Add lang_pred, the language whose profile is nearest, and score.

    A document's own PROFILE most frequent n-grams are ranked, whether or not any profile has them. Its distance
    to a language is the sum over them of how far their rank is from the profile's; one that the
    profile lacks counts as PROFILE places off. The score is 1 for equal rankings and 0 for nothing in
    common. A text that is null or has no letters is `und` with score 0, as is every text if
    there are no profiles. All rows and columns stay; columns named lang_pred and score are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", lang_pred string, score double"
    return docs.mapInArrow(_classifier(profiles), schema)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them by a hash of doc_id."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = language_profiles(docs.where(~held_out))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles).select("doc_id", "held_out", "lang_pred", "score")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str, least_score: float = LEAST_SCORE) -> DataFrame:
    """The documents written in one of the languages that `docs` names, by their text alone.

    Texts of less than about 100 characters have too few n-grams to tell a related language that `docs` doesn't name.
    """
    judged = identify_language(packed(docs), language_profiles(docs))
    return unpacked(judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)), docs.columns)
