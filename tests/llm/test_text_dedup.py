"""Near duplicates, repeated lines and repeated passages against brute force."""

import itertools
import random
import re

import pyarrow as pa

from hoverpoint.llm import components, repeated_lines
from hoverpoint.llm.components import connected_components, merged_components
from hoverpoint.llm.language import keep_known_languages
from hoverpoint.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups, rare_shingles
from hoverpoint.llm.repeated_lines import LineRuns, clean_repeated_lines, drop_repeated_lines
from hoverpoint.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def some_texts():
    """Invented texts: edited copies, shared passages, short, blank, null and very long ones."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choice(words) for _ in range(120)]
    texts = [" ".join(base)] * 3
    for edits in (1, 2, 3, 5, 8, 8, 12):
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    other = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(6)]
    texts += [*other, other[0] + "\n" + " ".join(base[20:60]), other[1].upper(), "one two", "One  two", "one", "", " \n\t ", None, "é" * 30 + " x y z"]
    return [*texts, " ".join(rng.choice(words) for _ in range(30_000))]


def test_groups_match_brute_force(make_docs):
    texts = some_texts()
    for size, percent in ((3, 85), (5, 80)):
        sets = []
        for text in texts:
            words = WORD.findall((text or "").lower())
            sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
        group = list(range(len(texts)))
        for _ in texts:
            for a, b in itertools.combinations(range(len(texts)), 2):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        found = near_duplicate_groups(make_docs(texts), size, percent).collect()
        assert sorted(map(tuple, found)) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_one_row_of_each_group_stays(spark, make_docs):
    text = "a b c d e f g h"
    docs = make_docs([(5, text, "en", "a"), (3, text, None, None), (3, text, None, None), (9, "", "en", "a"), (4, None, "en", "a")])
    assert sorted(r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()) == [3, 4, 9]
    assert drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_finished_groups_take_no_further_step(spark, monkeypatch):
    """Links that all lead to the smallest node of their group are read once, not passed through steps that change nothing."""
    stored, saved = [], components.saved
    monkeypatch.setattr(components, "saved", lambda df, name: stored.append(name) or saved(df, name))
    stars = spark.createDataFrame([(1, 5), (6, 1), (2, 7), (1, 5)], "a long, b long")
    assert sorted(map(tuple, connected_components(stars).collect())) == [(1, 1), (2, 2), (5, 1), (6, 1), (7, 2)]
    assert stored == ["links", "least"]


def test_further_links_merge_groups(spark):
    groups = connected_components(spark.createDataFrame([(1, 5), (5, 6), (2, 7), (3, 8)], "a long, b long"))
    links = spark.createDataFrame([(6, 7), (5, 1), (0, 8), (20, 21)], "x long, y long")
    assert sorted(map(tuple, merged_components(groups, links).collect())) == [(0, 0), (1, 1), (2, 1), (3, 0), (5, 1), (6, 1), (7, 1), (8, 0), (20, 20), (21, 20)]
    assert sorted(map(tuple, merged_components(groups, links.limit(0)).collect())) == sorted(map(tuple, groups.collect()))


def test_repeated_lines(make_docs):
    common, other = "This line stands in very many of the documents", "x" * 39
    texts = [f"{common}\nown line {i}\n{other}\n" for i in range(4)] + [f"  {common.upper()}\t", None, "", common + "\n" + common]
    rows = {r.doc_id: r for r in clean_repeated_lines(make_docs(texts)).collect()}
    assert [rows[i].n_dropped for i in range(8)] == [1, 1, 1, 1, 1, 0, 0, 0]
    assert [rows[i].n_lines for i in range(8)] == [4, 4, 4, 4, 1, 1, 1, 2]
    assert rows[0].text == f"own line 0\n{other}\n" and rows[4].text == "" and rows[7].text == common + "\n" + common
    assert clean_repeated_lines(make_docs(texts).limit(0)).count() == 0


def test_lines_of_a_large_batch_are_split_part_by_part():
    """Lines and keys in memory follow a bounded part of the texts, not the whole Arrow batch."""
    texts = [f"line {i} of a text that is long enough to count\nshort\n" * 200 for i in range(400)] + [None, ""]
    key = repeated_lines._lines(pa.array(texts[300:301]), 40)[2][0]
    batch = pa.record_batch({"doc_id": pa.array(range(402)), "text": pa.array(texts), "drop": pa.array([[key]] * 402)})
    keys = list(repeated_lines._key_lister(40)([batch]))
    assert len(keys) > 3 and [i for b in keys for i in b.column("doc_id").to_pylist()] == list(range(400))
    kept = list(repeated_lines._line_dropper(40)([batch]))
    assert len(kept) > 3 and max(b.num_rows for b in kept) < 200
    rows = [r for b in kept for r in b.to_pylist()]
    assert [r["doc_id"] for r in rows] == list(range(402)) and [r["n_dropped"] for r in rows] == [200 * (i == 300) for i in range(402)]
    assert [r["text"] for r in rows] == [*texts[:300], "short\n" * 200, *texts[301:400], "", ""]


def test_line_runs_are_compacted_and_can_be_resumed(spark, make_docs):
    line = "A line that comes again with each new batch of documents"
    runs = LineRuns(spark, fanout=2)
    for i in range(5):
        runs.add(make_docs([(i, line, "en", "a")]))
    assert sorted(level for level, _ in runs.runs) == [0, 2]
    later = LineRuns(spark, fanout=2, runs=runs.runs)
    assert [r.n_dropped for r in later.clean(make_docs([(4, line, "en", "a"), (1, line, "en", "a")])).orderBy("doc_id").collect()] == [1, 0]


def test_repeated_passages_match_brute_force(make_docs):
    texts, size, first = some_texts(), 13, {}
    words = [WORD.findall(t or "") for t in texts]
    for i, w in enumerate(words):
        for k in range(len(w) - size + 1):
            first.setdefault(tuple(w[k : k + size]), i)
    for row in remove_repeated_passages(make_docs(texts), size).collect():
        w = words[row.doc_id]
        gone = {p for k in range(len(w) - size + 1) if first[tuple(w[k : k + size])] < row.doc_id for p in range(k, k + size)}
        assert (row.n_words, row.n_removed, row.kept_text) == (len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone))
    assert remove_repeated_passages(make_docs(texts).limit(0)).count() == 0


def test_filtering_stages_keep_clashing_columns(spark, make_docs):
    docs = make_docs(["the first of all texts", "of the second text", None])
    for stage in (keep_known_languages, drop_repeated_lines, drop_near_duplicates):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and {r.score for r in kept.collect()} == {7}


def template_texts(n, own, common=400):
    """Invented texts from one template, each with `own` words of its own at the end."""
    template = [f"t{i}" for i in range(common)]
    return [" ".join(template + [f"o{i}x{k}" for k in range(own)]) for i in range(n)]


def test_large_buckets_lose_no_link(make_docs):
    rng, texts = random.Random(3), template_texts(150, 70)
    # near copies of texts that aren't alike themselves, and two large groups of copies with a few edits
    for i in range(0, 150, 10):
        words = texts[i].split()
        words[rng.randrange(400)] = "edited"
        texts.append(" ".join(words))
    for base in (texts[1].split(), texts[2].split()):
        texts += [" ".join([*base[:k], f"n{k}", *base[k + 1 :]]) for k in range(80)]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = list(range(len(texts)))
    before = None
    while before != group:
        before = list(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert len(set(group)) == 150
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(make_docs(texts)).collect()} == dict(enumerate(group))


def test_texts_of_one_template_share_no_rare_shingle(spark):
    """Sets with a similarity of 0.74 form no pairs, however many they are."""
    sets = spark.createDataFrame([(i, [*range(400), *range(1000 * (i + 1), 1000 * (i + 1) + 70)]) for i in range(300)], "doc_id long, shingle_set array<long>")
    # two sets of 470 can be linked only if one of the first 53 shingles of each is shared
    assert rare_shingles(sets, 80).where("place < 53").count() == 0
