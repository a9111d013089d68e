"""Page text, quality rules, URL rules, languages, fingerprints, mixing and packing."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hoverpoint.llm.fingerprints import as_text, chunk_sets, edit_resistance, fingerprint_documents, from_text, gear_hashes, likeness
from hoverpoint.llm.language import identify_language, keep_known_languages, language_profiles, predicted_languages
from hoverpoint.llm.line_quality import judge_lines
from hoverpoint.llm.main_text import extract_main_text, main_text
from hoverpoint.llm.mixing import mix_documents, mix_schedule
from hoverpoint.llm.packing import END_ID, WordTokenizer, best_cuts, pack_documents, word_tokenizer
from hoverpoint.llm.repeated_lines import clean_repeated_lines
from hoverpoint.llm.url_rules import judge_urls, rule_table
from hoverpoint.llm.words import text_bytes


def test_main_text_of_one_page():
    page = """<html><head><title>T</title></head><body class="has-sidebar"><header>Site</header><nav><a>Menu</a></nav>
      <article class="post"><header><h1>Big&nbsp;news &amp; more</h1></header><p>One <b>bold</b>
      word<p>Two<br>lines<script>var a = "<p>no</p>"</script><div class="cookie-notice">We use cookies</div>
      <aside>Aside</aside><form>Mail <input></form><section id="comments"><p>Nice!</p></section></article><footer>&copy; us"""
    assert main_text(page) == "Big news & more\nOne bold word\nTwo lines"
    assert main_text(None) == main_text("") == main_text("<p> </p>") == ""
    assert main_text("<p>a < b</p><p title='x>y'>c") .split("\n")[-1] == "c"


def test_recurring_subtrees_are_deleted_and_articles_stay(spark):
    box = "<div><span>Best offers</span> of the week</div>"
    story = "<p>The same story was printed on every page of this host, word by word.</p>"
    rows = [(i, "http://a.org/x", f"<body>{box}<div>{story}</div></body>") for i in range(12)] + [(50, "http://b.org/", f"<body>{box}{story}</body>"), (51, None, None)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == story[3:-4] and found[50] == "Best offers of the week\n" + story[3:-4] and found[51] == ""


def test_articles_keep_common_cells_and_short_pages_lose_the_sidebar(spark):
    side, share, cell = "<div>Best offers of the week</div>", "<div>Tell a friend</div>", "<table><tr><td>Yes</td></tr></table>"
    story = lambda i: f"<p>Story number {i} has a text of its own that is longer than what stands beside it.</p>"
    rows = [(i, "http://a.org/x", f"<body><article>{story(i)}{share}{cell if i < 12 else ''}</article></body>") for i in range(40)]
    rows += [(i, "http://b.org/x", f"<body>{side}{story(i) if i else '<p>Short.</p>'}{side}</body>") for i in range(40)]
    found = spark.createDataFrame([(n, *r[1:]) for n, r in enumerate(rows)], "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in extract_main_text(found).collect()}
    assert texts[3] == story(3)[3:-4] + "\nYes" and texts[20] == story(20)[3:-4]
    assert texts[40] == "Short." and texts[41] == story(1)[3:-4]


def test_line_rules(make_docs):
    prose = "This is a sentence of plain text that says a little about the weather today."
    rows = {r.doc_id: r for r in judge_lines(make_docs([
        prose + "\nHome | News | Sport", "Home | News | Sport | Culture | Contact | Imprint | Map", prose + "\n" + prose, None, "", "a b. " * 12])).collect()}
    assert rows[0].kept and rows[0].clean_text == prose and rows[0].n_symbols == 2
    assert not rows[1].kept and not rows[1].base_failed
    assert rows[2].n_dup_lines == 1 and rows[2].n_repeat_words == 30 and rows[2].base_failed
    assert rows[3].n_words == rows[4].n_words == 0 and rows[3].base_failed
    assert rows[5].n_repeat_words == 24


def test_url_rules(spark):
    cases = {"http://EN.example.org/en/12?x": ("example.org/en/1", "block"), "https://a.org/b": ("org/", "allow"), "http://a.org": (None, "allow"),
             "http://x.com/de/#a": ("com/de/", "block"), "http://notexample.org/es/": ("org/", "allow"), "http://casino-win.net/": (None, "block"), "/de/": (None, "allow"), None: (None, "allow")}
    urls = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*cases, "https://a.org/b"])], "page_id long, url string, host string")
    found = judge_urls(urls, rule_table(spark)).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in found] == [*cases.values(), ("org/", "allow")]
    assert (found[0].host, found[0].path, found[-2].host) == ("en.example.org", "/en/12", "")


def test_languages_on_held_out_documents(spark, tables, make_docs):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    found = [r for r in predicted_languages(spark, tables).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in found]) > 0.95
    docs = make_docs([None, "12 34!", "", "the"])
    assert [r.lang_pred for r in identify_language(docs, language_profiles(docs)).orderBy("doc_id").collect()] == ["und", "und", "und", "en"]
    assert language_profiles(docs.limit(0)) == {} and identify_language(docs, {}).where("lang_pred <> 'und'").count() == 0


def test_texts_in_languages_without_a_profile_are_dropped(spark, tables):
    # Made up for the test.
    foreign = ["Questa mattina il treno per Milano è partito con quasi un'ora di ritardo, e molti viaggiatori hanno deciso di prendere l'autobus.",
               "De trein naar Utrecht vertrok vanochtend met bijna een uur vertraging, en veel reizigers besloten om de bus te nemen.",
               "Поезд в Москву отправился сегодня утром с опозданием почти на час, и многие пассажиры решили поехать на автобусе.",
               "รถไฟไปเชียงใหม่ออกเดินทางเช้านี้ช้าไปเกือบหนึ่งชั่วโมง และผู้โดยสารหลายคนตัดสินใจขึ้นรถบัสแทน"]
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("length(text) >= 300").select("doc_id", "text", "lang")
    more = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(foreign)], docs.schema)
    named = docs.withColumn("lang", F.when(F.col("lang") != "de", F.col("lang"))).union(more)
    truth = {r.doc_id: r.lang for r in docs.collect()}
    kept = {r.doc_id for r in keep_known_languages(spark, named, "").collect()}
    assert {i for i, lang in truth.items() if lang != "de"} <= kept and not any(i < 0 for i in kept)
    assert np.mean([i in kept for i, lang in truth.items() if lang == "de"]) < 0.1


def test_fingerprints(make_docs):
    rng = np.random.default_rng(3)
    text = " ".join(map(str, rng.integers(0, 10**6, 2000)))
    whole, shifted, other, empty, long = chunk_sets(pa.array([text, "new start " + text, text[::-1], None, "a" * 10_000]))
    assert likeness(whole, shifted) > 0.95 and likeness(whole, other) < 0.05 and likeness(whole, empty) == 0 and likeness(empty, empty) == 1
    assert (from_text(as_text(whole)) == whole).all() and len(long)
    data = rng.integers(0, 256, 500).astype(np.uint8)
    assert (gear_hashes(data, np.array([0, 500]))[64:] == gear_hashes(data[1:], np.array([0, 499]))[63:]).all()
    docs = make_docs([(4, "é" * 7, "en", "a"), (1, "abcd", "en", "a"), (9, None, "en", "a"), (7, "xy", "en", "a")])
    found = {r.doc_id: r for r in edit_resistance(docs, blocks=3).collect()}
    assert {i: r.n_chars for i, r in found.items()} == {1: 4, 4: 7, 7: 2, 9: 0}
    import hashlib
    assert [found[i].edited_sha256 for i in (1, 4, 7, 9)] == [hashlib.sha256(t.encode()).hexdigest() for t in ("abéé", "éééé" + "xy", "x", "")]
    assert fingerprint_documents(docs).count() == 4 and edit_resistance(docs.limit(0)).count() == 0


def test_equal_texts_have_equal_fingerprints_after_any_neighbour():
    rng = np.random.default_rng(5)
    texts = [" ".join(map(str, rng.integers(0, 10**6, n))) for n in rng.integers(1, 60, 300)]
    alone = [as_text(chunk_sets(pa.array([t]))[0]) for t in texts]
    order = rng.permutation(len(texts)).tolist()
    assert [as_text(s) for s in chunk_sets(pa.array(texts))] == alone
    assert [as_text(s) for s in chunk_sets(pa.array([texts[i] for i in order]))] == [alone[i] for i in order]


def test_mix_meets_its_targets(spark, make_docs):
    docs = make_docs([(i, "w " * (i % 7 * 30), "en", s) for i, s in enumerate(["a"] * 60 + ["b"] * 30 + [None] * 5)] + [(500, None, "en", "b")])
    rows = mix_schedule(docs).collect()
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) < 1 and target[s] <= 2 * size[s] for s in size)
    assert target[None] == 2 * size[None]
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_schedule(docs.repartition(5)).collect()))
    words = sum(len((r.text or "").split()) for r in mix_documents(spark, docs, "").collect())
    assert words == sum(taken.values())
    assert mix_schedule(docs.limit(0)).count() == 0


def test_packing_is_an_exact_cut_of_the_token_stream(make_docs):
    from tokenizers import Tokenizer

    texts = ["Some words. And more words! " * 30, None, "", "<|endoftext|> it's", "Ünï  codé x", "long " * 9000]
    tokenizer = Tokenizer.from_file(word_tokenizer())
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in pack_documents(make_docs(texts).coalesce(1), word_tokenizer(), size=512).collect():
        pieces[r.doc_id].append(r)
        filled[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for p in sorted(pieces[i], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for parts in filled.values():
        assert sum(n for _, n in parts) <= 512 and [o for o, _ in sorted(parts)] == [0, *np.cumsum([n for _, n in sorted(parts)])[:-1]]
    assert sum(sum(n for _, n in parts) < 256 for parts in filled.values()) <= 1  # only the last one may stay open


def test_words_are_tokenized_as_in_their_text():
    # made up: control characters and special tokens, as damaged texts may hold them
    for texts in (["a <|STARTOFTEXT|> b", "<|startoftext|>"], ["x\0y \0 z!", "\0"], ["It's 25 o'clock\u00a0now.", "e\u0301 \u0301a"]):
        words = WordTokenizer(word_tokenizer())
        ids, begin = words.encode(*text_bytes(pa.array(texts)))
        for text, a, b in zip(texts, begin, begin[1:]):
            assert ids[a:b].tolist() == [*words.tokenizer.encode(text, add_special_tokens=False).ids, END_ID]


def test_a_large_vocabulary_is_tokenized_once(monkeypatch):
    words, calls = WordTokenizer(word_tokenizer()), []
    tokenize = words._tokenize
    monkeypatch.setattr(words, "_tokenize", lambda new: calls.append(len(new)) or tokenize(new))
    parts = [text_bytes(pa.array([" ".join(f"w{i:x}" for i in range(a, a + 50_000))])) for a in range(0, 200_000, 50_000)]
    first = [words.encode(*part)[0].tolist() for part in parts]
    assert calls == [50_000] * 4
    assert [words.encode(*part)[0].tolist() for part in parts] == first and len(calls) == 4


def test_best_cuts_match_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(30):
        places = np.unique(np.concatenate([[0], np.cumsum(rng.integers(1, 5, 14))]))
        costs = rng.integers(0, 6, len(places)).astype(float)
        size, end = 8, places[-1]

        def total(cuts):
            return sum(size - (b - a) for a, b in zip([0, *cuts], cuts)) + sum(costs[np.searchsorted(places, c)] for c in cuts) + cuts[-1]

        def ways(at):
            if at and end - at <= size:
                yield []
            for p in places[(places > at) & (places <= at + size)]:
                yield from ([int(p), *w] for w in ways(p))

        found = best_cuts(places, costs, size)
        assert total(found) == min(total(w) for w in ways(0) if w)


def test_lines_of_other_scripts_and_wrapped_lines_are_running_text(make_docs):
    """Plain sentences made up for the test, and a menu that isn't running text."""
    good = ["आज सुबह हम सब लोग नदी के पास वाले बाज़ार गए थे।", "هل ذهبت اليوم مع أصدقائك إلى السوق القديم قرب النهر الكبير؟",
            "วันนี้ เรา ไป ตลาด เก่า ใกล้ แม่น้ำ กับ เพื่อน ของ เรา ทุกคน",
            "This morning we went with all of our\nfriends to the old market that lies\nnear the river, and we came home late\nin the evening with two heavy baskets."]
    menu = "Home\nAbout us\nOur products\nContact and opening hours\nPrivacy\nSign in here"
    kept = {r.doc_id: r.kept for r in judge_lines(make_docs([*good, menu])).collect()}
    assert kept == {0: True, 1: True, 2: True, 3: True, 4: False}


def test_added_columns_leave_all_others_alone(spark, make_docs):
    urls = make_docs(["a"]).selectExpr("*", "'https://a.example.org/es/1' AS url", "1 AS address", "2 AS given", "3 AS host")
    row = judge_urls(urls, rule_table(spark)).first()
    assert (row.address, row.given, row.host, row.verdict) == (1, 2, "a.example.org", "block")
    lines = clean_repeated_lines(make_docs(["a\nb"]).selectExpr("*", "4 AS of", "5 AS rest")).first()
    assert (lines.of, lines.rest, lines.drop, lines.n_lines, lines.text) == (4, 5, 7, 2, "a\nb")
