"""The text jobs against brute force, on small made-up rows with nulls, repeats and clashing columns."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece

from starloom.llm import (
    benchmark_leaks,
    language_id,
    near_duplicates,
    quality_rules,
    repeated_passages,
    secret_scan,
    sentence_pieces,
    site_templates,
    surrogates,
    token_counts,
)
from starloom.llm.text import distinct, mix

random.seed(7)
WORDS = ["".join(random.choices("abcdefghijklmnop", k=random.randint(2, 8))) for _ in range(400)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(300, 1)
    near = base.split()
    near[150] = "changed"
    texts = [base, base, " ".join(near), prose(300, 2), prose(300, 3) + " " + base[:900], "one two", "", None, "word " * 400,
             prose(40, 4), prose(9000, 5)]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(3, texts[3], "x", "y"), (None, prose(60, 6), None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n_words string")


def collected(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_statistics_equal_a_plain_count(docs):
    def plain(text):
        words, lines, seen, copies = re.findall(r"[^\x20\x09-\x0D]+", text or ""), (text or "").split("\n"), set(), 0
        for line in lines:
            copies += bool(line.strip()) and line in seen
            seen.add(line)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), copies, len(inside)

    found = quality_rules.text_statistics(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == plain(r.text)


def test_near_duplicates_share_a_class(docs):
    found = near_duplicates.with_class(docs)
    classes = dict(collected(found.where("doc_id is not null"), "doc_id", "class_id"))
    assert found.count() == docs.count()
    assert classes[0] == classes[1] == classes[2] == 0
    assert all(classes[i] == i for i in (3, 4, 5, 6, 7, 8, 9, 10))
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert collected(kept.where("doc_id is not null"), "doc_id") == [(i,) for i in sorted((0, 3, 4, 5, 6, 7, 8, 9, 10), key=lambda x: repr((x,)))]


def test_large_groups_are_joined_and_texts_with_a_common_part_are_not(spark):
    base, shared = prose(200, 50).split(), prose(100, 51)
    rows = []
    for i in range(60):  # copies with one word changed each: any two share nine of ten shingles
        copy = list(base)
        copy[3 * i] = f"changed{i}"
        rows += [(i, " ".join(copy)), (100 + i, shared + " " + prose(100, 100 + i))]
    found = near_duplicates.with_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: 0 if i < 100 else i for i, _ in rows}


@pytest.mark.parametrize("values", [0, 1, 5, 3000, 10**9])
def test_distinct_hashes_equal_a_plain_count(values):
    h = mix(np.random.default_rng(3).integers(0, max(values, 1), 5000 if values else 0).astype(np.uint64))
    at, times = distinct(h)
    assert (np.diff(at) > 0).all()
    assert dict(zip(h[at].tolist(), times.tolist(), strict=True)) == collections.Counter(h.tolist())


def test_only_common_shingles_leave_spark(spark, monkeypatch):
    phrase = prose(9, 60)
    rows = [(f"{prose(150, 1000 + i)} {phrase if i % 5 == 0 else ''}",) for i in range(300)]
    collected_rows, plain = [], type(spark.range(1)).toPandas

    def counted(self):
        found = plain(self)
        collected_rows.append(len(found))
        return found

    monkeypatch.setattr(type(spark.range(1)), "toPandas", counted)
    common, other = near_duplicates.common_shingles(spark.createDataFrame(rows, "text string").repartition(30))
    assert len(common) == 5 and other == 1  # the five shingles of the phrase
    assert max(collected_rows) < 300  # of 45,000 different ones


def test_removed_bytes_equal_brute_force(docs):
    length = 400
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    times = collections.Counter(data[i:i + length] for _, data in rows for i in range(len(data) - length + 1))
    wanted = []
    for doc_id, data in rows:
        gone = set()
        for i in range(len(data) - length + 1):
            if times[data[i:i + length]] > 1:
                gone.update(range(i, i + length))
        rest = bytes(b for i, b in enumerate(data) if i not in gone)
        wanted.append((doc_id, len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(rest).hexdigest()))
    found = [(r.doc_id, r.n_removed, r.n_spans, hashlib.sha256(r.rest).hexdigest()) for r in repeated_passages.remove_repeats(docs).collect()]
    assert sorted(found, key=repr) == sorted(wanted, key=repr)


def test_benchmark_items_are_found_inside_long_texts(spark, docs):
    items = spark.createDataFrame([(1, " ".join(prose(9000, 5).split()[5000:5030])), (2, prose(30, 99)), (3, None), (4, "")], "item_id long, text string")
    assert collected(benchmark_leaks.find_leaks(docs, items), "doc_id", "item_id") == [(10, 1)]
    assert benchmark_leaks.find_leaks(docs, items.limit(0)).count() == 0


def test_items_of_five_words_are_always_found(spark):
    words = [f"w{i}" for i in range(6000)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, prose(300, 1))], "doc_id long, text string")
    items = spark.createDataFrame([(i, " ".join(words[9 * i:9 * i + 5 + i % 2])) for i in range(600)], "item_id long, text string")
    assert collected(benchmark_leaks.find_leaks(docs, items), "doc_id", "item_id") == sorted(((1, i) for i in range(600)), key=repr)


def test_pieces_restore_every_text_whatever_the_chunks(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [prose(500, 1), "a" * 700, "the" * 300, "\n \n▁ é漢 " * 60, "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for chunk in (64, 1 << 16):
        back = sentence_pieces.decode(sentence_pieces.encode(rows, model, chunk), model)
        assert [t for _, t in sorted(collected(back, "doc_id", "decoded"))] == [t or "" for t in texts]


def test_pieces_are_those_of_the_unchanged_model(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    english = "The merges of the vocabulary decide, internationally and unbelievably often, where words are cut. "
    texts = [english * 20, english.replace(" ", "") * 20, "a" * 700, "  two  spaces\n\n" * 30, "Straße é漢字かな " * 40, prose(500, 1), " ", "x"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    plain = sentencepiece.SentencePieceProcessor(model_file=model)
    for chunk in (64, 1 << 16):
        found = dict(collected(sentence_pieces.encode(rows, model, chunk), "doc_id", "piece_ids"))
        assert found == {i: plain.encode(text) for i, text in enumerate(texts)}


def test_length_sums_answer_any_limit(spark):
    lengths = [0, 3, 3, 10, 5000]
    table = token_counts.length_histogram(spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens long"))
    for r in table.collect():
        assert r.total_truncated == sum(min(n, r.n_tokens) for n in lengths)
        assert r.docs_over == sum(n > r.n_tokens for n in lengths)
    assert token_counts.truncated_total(table, 7).first().total == 0 + 3 + 3 + 7 + 7
    assert token_counts.length_quantile(table, 0.5).first().n_tokens == 3


def test_random_strings_count_as_secrets_and_words_do_not(spark):
    # Made-up credentials for the test.
    draw = random.Random(3)
    key = "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=48))
    rows = [(1, f"{prose(200, 1)} {key} end"), (2, f"{prose(50, 2)} password: hunter22 end"), (3, f"{prose(90, 3)} {''.join(WORDS[:5])}"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    pairs = secret_scan.letter_pairs(docs.where("doc_id != 1"))  # so few texts would learn the key itself
    found = secret_scan.find_secrets(docs, pairs, secret_scan.evidence_needed(docs, pairs, false_share=0.05))
    kinds = {r.doc_id: [s.kind for s in r.secrets] for r in found.collect()}
    assert kinds == {1: ["random"], 2: ["assign"], 3: [], 4: []}
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(found).collect()}
    assert masked[1] == f"{prose(200, 1)} [secret] end"
    assert masked[2] == f"{prose(50, 2)} [secret] end"


def test_strings_that_are_odd_but_regular_are_no_secrets(spark):
    regular = ["qzqzqzqzqzqzqzqzqzqzqzqz", "zzzzzzzzzzzzzzzzzzzzzzzzz", "0123456789qwxz0123456789qwxz"]
    plain = spark.createDataFrame([(i, prose(300, i)) for i in range(30)], "doc_id long, text string")
    docs = plain.union(spark.createDataFrame([(100 + i, f"see {t} here") for i, t in enumerate(regular)], plain.schema))
    pairs = secret_scan.letter_pairs(plain)
    assert secret_scan.evidence_needed(docs, pairs) == float("inf")  # not one of them counts as a find
    assert all(not r.secrets for r in secret_scan.find_secrets(docs, pairs, 5.0).collect())


def test_short_random_keys_are_found(spark):
    # Made-up credentials for the test.
    draw = random.Random(5)
    keys = ["".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=k)) for k in (12, 16, 19)]
    plain = spark.createDataFrame([(i, prose(200, i)) for i in range(20)], "doc_id int, text string")
    docs = plain.unionByName(spark.createDataFrame([(100 + i, f"é {prose(9, i)} {key} end") for i, key in enumerate(keys)], plain.schema))
    pairs = secret_scan.letter_pairs(plain)
    found = secret_scan.find_secrets(docs, pairs, secret_scan.evidence_needed(docs, pairs))
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(found).collect()}
    assert all(masked[100 + i] == f"é {prose(9, i)} [secret] end" for i in range(3))
    assert masked[5] == prose(200, 5)


def test_surrogates_keep_type_and_reference(spark):
    # Made-up people and numbers for the test.
    text = "Mrs. Anna Schmidt (212) 555-0199, a.b@mail.example.com. Schmidt wrote to a.b@mail.example.com"
    docs = spark.createDataFrame([(1, text), (2, "a.b@mail.example.com"), (3, None), (4, "plain")], "doc_id int, text string")
    new = {r.doc_id: r.text for r in surrogates.replace_entities(docs, b"key").collect()}
    assert not re.search("Schmidt|Anna|555-0199|a\\.b@", new[1] + new[2])
    assert new[1].count(new[2]) == 2 and new[3] is None and new[4] == "plain"
    assert re.search(r"\(\d{3}\) \d{3}-\d{4}", new[1])


def test_russian_names_alone_are_replaced(spark):
    # Made-up people for the test.
    docs = spark.createDataFrame([(1, "Вчера Господин Иванов был дома."), (2, "Госпожа Петрова пишет.")], "doc_id int, text string")
    new = {r.doc_id: (r.text, r.n_replaced) for r in surrogates.replace_entities(docs, b"key").collect()}
    assert "Иванов" not in new[1][0] and "Петрова" not in new[2][0]
    assert new[1][0].startswith("Вчера Господин ") and new[1][1] == new[2][1] == 1


def test_site_templates_go_and_articles_stay(spark):
    page = "<body><div><div class=x1>Same on all pages</div><p>Own &amp; text {0}<br>line<p>second {0}</div><footer>f</footer></body>"
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(6)] + [(9, None, None), (10, "http://b.example/", page.format(10))]
    found = site_templates.main_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    texts = {r.page_id: r.main_text for r in found.collect()}
    assert texts[3] == "Own & text 3 line\n\nsecond 3"
    assert texts[9] == "" and texts[10].startswith("Same on all pages")


def test_article_text_stays_however_often_it_recurs(spark):
    article = ("<article><div><p>Join us</p><p>Write to us</p></div><h1>Dish {0}</h1><ul><li>Salt</li><li>Oil {0}</li></ul>"
               "<table><tr><td>Yes</td><td>{0}</td></tr></table><figure><figcaption>Ready</figcaption></figure><div>Enjoy</div></article>")
    plain = "<body><div>Menu</div><p>Text {0}</p><p>{1}</p></body>"
    rows = [(i, "http://a.example/", article.format(i)) for i in range(8)]
    rows += [(100 + i, "http://b.example/", plain.format(i, "Seen on a few pages" if i < 6 else f"Other {i}")) for i in range(80)]
    found = site_templates.main_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    texts = {r.page_id: r.main_text.split("\n\n") for r in found.collect()}
    assert texts[3] == ["Dish 3", "Salt", "Oil 3", "Yes", "3", "Ready", "Enjoy"]
    assert texts[102] == ["Text 2", "Seen on a few pages"]


def test_languages_are_told_apart(spark):
    english = ["the house and the garden are in the old town where they live", "this is what we have been waiting for all the time"]
    german = ["das haus und der garten sind in der alten stadt wo sie wohnen", "das ist es worauf wir die ganze zeit gewartet haben"]
    known = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate([*((t, "en") for t in english), *((t, "de") for t in german)])],
                                  "doc_id int, text string, lang string")
    learned = language_id.learn(known)
    asked = spark.createDataFrame([(1, "they live in the old house"), (2, "sie wohnen in der alten stadt"), (3, None), (4, "123 !")], "doc_id int, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify(asked, learned).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und"}


def test_names_and_values_that_only_look_like_boilerplate_stay():
    for html, wanted in [
        ("<p>One</p><svg-icon></svg-icon><p>Two</p>", ["One", "Two"]),
        ('<h1 class="article-header">Title</h1><p class="related-work">Others</p>', ["Title", "Others"]),
        ('<div title="the hidden truth">Seen</div><div hidden>Not seen</div><div style="display: none">Nor this</div>', ["Seen"]),
        ("<article>Teaser</article><div>The text that the page is about</div>", ["Teaser", "The text that the page is about"]),
        ('<p class="advert">Buy</p><div class="related">More</div><p>Text</p>', ["Text"]),
    ]:
        assert site_templates.parse_page(html)[0] == wanted


def test_columns_with_the_names_of_results_do_no_harm(spark):
    passage = prose(120, 70)
    docs = spark.createDataFrame([(1, passage, "a", 5, "b", "x"), (2, "more " + passage, "c", 6, "d", "y")],
                                 "doc_id long, text string, rest string, n_bytes int, spans string, N_Replaced string")
    found = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    assert (found[1].rest, found[2].rest, found[2].spans, found[2]["N_Replaced"]) == (b"", b"more ", "d", "y")
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0
    assert [r.n_replaced for r in surrogates.replace_entities(docs.drop("rest"), b"made up for this test").collect()] == [0, 0]
    items = spark.createDataFrame([(7, " ".join(passage.split()[5:40]))], "item_id int, text string")
    assert collected(benchmark_leaks.find_leaks(docs, items), "doc_id", "item_id") == [(1, 7), (2, 7)]


def test_stages_keep_the_columns_of_the_table(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    text = "the password: hunter2000 is made up for this test and the text goes on"
    docs = spark.createDataFrame([(1, text, "en", 0.5, "own", 9)], "doc_id long, text string, lang string, score double, secrets string, n_chars int")
    [row] = corpus_pipeline.without_secrets(spark, corpus_pipeline.known_language(spark, docs, ""), "").collect()
    assert (row.score, row.secrets, row.n_chars) == (0.5, "own", len(row.text))
    assert "hunter2000" not in row.text
