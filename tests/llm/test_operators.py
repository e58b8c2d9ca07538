"""The corpus operators on small made-up tables with odd rows, against plain Python."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lmframe.llm import (bpe, decontaminate, exact_dedup, graph, licenses, near_dedup, passages, privacy, quality,
                         token_files, warc)

SCHEMA = "doc_id long, text string, row string, id string"


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("abcdefghij") + rng.choice("klmnopqrst") + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: none, empty, blank, equal, nearly equal, long, and unlike ones."""
    rng = random.Random(5)
    base = [words(rng, n) for n in (1, 2, 40, 60, 200, 9000)]
    near = []
    for text in base[2:5]:
        for _ in range(12):
            copy = text.split(" ")
            for _ in range(rng.randrange(1, 5)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.randrange(9))
            near.append(" ".join(copy))
    return [None, "", " \n", *base, *near, base[3], base[3].replace(" ", "\n  "), base[4].upper()]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(100 - i, t, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, texts[5], None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, nothing):
    groups = {}
    for r in docs.collect():
        groups.setdefault(re.sub("[\x20\x09-\x0D]+", " ", r.text or ""), []).append(r.doc_id)
    want = sorted((str(i), min(j for j in ids if j is not None), len(ids), i == min(j for j in ids if j is not None),
                   hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    assert sorted((str(r[0]), *r[1:]) for r in exact_dedup.exact_copies(docs).collect()) == want
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(j for j in ids if j is not None) for ids in groups.values())
    assert exact_dedup.exact_copies(nothing).count() == exact_dedup.drop_exact_copies(nothing).count() == 0


def test_small_bitmap_only_sends_more_rows(spark):
    digests = spark.range(500).selectExpr("cast(id % 400 as string) as digest")
    pages = exact_dedup.repeated_cells(digests, "digest", 1024)
    marked = exact_dedup.mark_possible_repeats(digests, "digest", pages, 1024)
    assert marked.where("cast(digest as int) < 100 and not possible_repeat").count() == 0


def test_rows_of_known_keys_all_pass(spark):
    rows, known = spark.range(20_000), spark.range(0, 20_000, 100).withColumnRenamed("id", "k")
    left = {r.id for r in exact_dedup.possible_matches(rows, "id", known, "k").collect()}
    assert set(range(0, 20_000, 100)) <= left and len(left) < 400


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_copies_are_all_found(docs, nothing, size, percent):
    sets = {}
    for r in docs.where("doc_id is not null").collect():
        w = (r.text or "").encode().lower().split()
        sets[r.doc_id] = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    root[a] = min(root[a], root[b])
    found = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_copies(docs, size, percent).collect()}
    assert {r for r in found if r[0] is not None} == {(i, len(s), root[i], i == root[i]) for i, s in sets.items()}
    assert {(r[2], r[3]) for r in found if r[0] is None} == {(None, True)}
    assert near_dedup.near_copies(nothing).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch, docs):
    want = sorted(map(str, near_dedup.near_copies(docs, 3, 85).collect()))
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 4)
    assert sorted(map(str, near_dedup.near_copies(docs, 3, 85).collect())) == want


@pytest.mark.parametrize(("reach", "tasks"), [(0, 8), (256, 200)])
def test_near_copies_in_crowds_and_over_task_borders(spark, monkeypatch, reach, tasks):
    # Made-up texts that share 60 of 100 words; the last five differ from an earlier one in 8 words.
    sets = [[f"t{k}" for k in range(60)] + [f"w{i}x{k}" for k in range(40)] for i in range(8)]
    sets += [own[:92] + [f"v{i}x{k}" for k in range(8)] for i, own in enumerate(sets[:5])]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(sets)], "doc_id long, text string")
    # Without neighbours to compare, all pairs have to be found by their rare shingles.
    monkeypatch.setattr(near_dedup, "REACH", reach)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        found = {r.doc_id: r.component_id for r in near_dedup.near_copies(docs, 1, 85).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == {i: i if i < 8 else i - 8 for i in range(13)}


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(60)] + [(100 + i, 100 + (i + 1) % 9) for i in range(9)] + [(7, 7)]
    found = dict(graph.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(61)} | {100 + i: 100 for i in range(9)}


def test_benchmark_hits(spark, docs, nothing, texts):
    items = [("b", " ".join(texts[8].split(" ")[5000:5030]).upper()), ("a", texts[3] + "!"), ("none", None), ("empty", "?")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for i, t in items:
        w = word.findall((t or "").lower())
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(i)
    for r, n_words, n_hit, found in ((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in
                                     decontaminate.benchmark_hits(docs.where("doc_id is not null"), benchmark).collect()):
        w = word.findall((texts[100 - r] or "").lower())
        hit = {k + j for x in windows for k in range(len(w)) if tuple(w[k:k + len(x)]) == x for j in range(len(x))}
        ids = {i for x, y in windows.items() if any(tuple(w[k:k + len(x)]) == x for k in range(len(w))) for i in y}
        assert (n_words, n_hit, found) == (len(w), len(hit), sorted(ids))
    assert decontaminate.benchmark_hits(nothing, benchmark).count() == 0
    assert decontaminate.decontaminate(docs, benchmark.limit(0)).count() == docs.count()


def test_benchmark_words_are_cut_out(spark):
    docs = spark.createDataFrame([(1, "Hello, one two THREE four. End"), (2, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", "Two three!")], "item_id string, text string")
    cut = dict(decontaminate.decontaminate(docs, benchmark, spans_only=True).collect())
    assert cut == {1: "Hello, one   four. End", 2: None}


def test_benchmark_words_are_cut_from_rows_that_share_an_id(spark):
    docs = spark.createDataFrame([(i, t, i, "x") for i in (1, None) for t in ("one two three", "two three four", "four", "two three four")],
                                 "doc_id long, text string, cuts long, key string")
    benchmark = spark.createDataFrame([("a", "Two three!")], "item_id string, text string")
    cut = decontaminate.decontaminate(docs, benchmark, spans_only=True)
    assert cut.columns == docs.columns
    assert Counter(map(tuple, cut.collect())) == Counter(
        (i, t, i, "x") for i in (1, None) for t in ("one  ", "  four", "four", "  four"))


@pytest.mark.parametrize("size", [2, 13])
def test_a_large_benchmark_is_looked_up_in_several_sets(spark, docs, texts, size, monkeypatch):
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate([*texts[3:7], "a b c", "nowhere"])], "item_id long, text string")
    hits = lambda: sorted(str(r) for r in decontaminate.benchmark_hits(docs, benchmark, size).collect())
    whole = hits()
    monkeypatch.setattr(decontaminate, "MAX_SET_WINDOWS", 30)
    assert len(decontaminate._readings(decontaminate.benchmark_windows(benchmark, size))) > 2
    assert hits() == whole


def test_encoding_matches_the_library(spark, docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, coder = Tokenizer.from_file(file), bpe.BytePairCoder(open(file).read())
    rng = random.Random(1)
    parts = ["a", "Bé", " ", "  ", "\n", "'s", "don't", "12", "²", "<|endoftext|>", "!", "\x85", "\xa0", "漢字", "😀", "zz", "ization"]
    for text in ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)] + ["xq" * 2000, " " * 999]:
        ids = coder.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert coder.decode(ids.astype(np.int64)) == library.decode(ids.tolist(), skip_special_tokens=False)
    tokens = bpe.encode_texts(docs)
    assert {(r.doc_id, r.text) for r in bpe.decode_ids(tokens).collect()} == {(r.doc_id, r.text or "") for r in docs.collect()}


def test_packed_ids_return():
    rng = np.random.default_rng(1)
    for ids in (np.array([0]), rng.integers(0, 50_000, 1001), np.zeros(500, int), np.array([2**59, 0, 1]), np.arange(61)):
        assert (token_files.unpack(token_files.pack(ids)) == ids).all()


def test_words_are_encoded_as_by_the_library(monkeypatch):
    # Texts made up for the test.
    texts = ["", "\n", "  a  b ", "don't. \u00c9\u00e9!! \u00c0B. \u00b5 \u00aa \u00df. e\u0301 12,3 \u4f60\u597d", "a\tb\r\nc A. a.a ...",
             "Rain, rain; RAIN snow*"]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        model = file.read()
    library = Tokenizer.from_str(model)
    for remembered in (800_000, 2):
        monkeypatch.setattr(token_files, "_REMEMBERED", remembered)
        coder = token_files.WordTokenizer(model, 1)
        for _ in range(2):
            assert [ids.tolist() for ids in coder.encode(texts)] == [
                library.encode(text, add_special_tokens=False).ids + [1] for text in texts]
        assert len(coder.known) <= remembered


def test_token_files_return_all_ids(spark, docs):
    path = tempfile.mkdtemp() + "/tokens"
    token_files.write_token_files(docs, path)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, want = 0, []
    for r in docs.where("doc_id is not null").orderBy("doc_id").collect():
        n = len(library.encode(r.text or "", add_special_tokens=False).ids) + 1
        want.append((r.doc_id, start, n))
        start += n
    assert [tuple(r)[:3] for r in token_files.token_file_index(spark, path).orderBy("start").collect()] == want


def test_archives_return_all_pages(spark):
    pages = [(3, "http://a b", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (5, "u", ""), (4, "u", "x" * 200_000)]
    path = tempfile.mkdtemp() + "/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload) for r in warc.read_archives(spark, path).collect()}
    text = "<p>é</p>".encode()
    assert found == {1: ("response", None, len(text), text), 3: ("revisit", 1, len(text), None), 2: ("response", None, 0, b""),
                     5: ("revisit", 2, 0, None), 4: ("response", None, 200_000, b"x" * 200_000)}


def test_damaged_archives_are_refused():
    good = warc.record(1, "u", b"payload", None, "2026-01-01T00:00:00Z")
    assert [b for _, b in warc.read_records(good + good)] == [b"payload"] * 2
    with pytest.raises(ValueError, match="cut short"):
        list(warc.read_records(good[:-20]))
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(gzip.compress(gzip.decompress(good).replace(b"payload\r\n\r\n", b"PAYLOAD\r\n\r\n"))))


def test_records_of_any_size_end_in_zero():
    assert warc.record(1, None, bytes(17_000_000), None, "")[-1] == 0


def test_licences_are_found_and_inherited(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c.txt", "no notice"), ("a/b/d.txt", None),
             ("e.txt", "text.\nlicensed under the apache license version 2.0"), ("f/g.txt", ""), (None, "x")]
    found = licenses.file_licenses(spark.createDataFrame(files, "path string, text string"))
    assert {r.path: (r.license, r.license_folder) for r in found.collect()} == {
        "a/LICENSE": ("MIT", None), "a/b/c.txt": ("MIT", "a/"), "a/b/d.txt": ("MIT", "a/"),
        "e.txt": ("Apache-2.0", None), "f/g.txt": (None, None), None: (None, None)}


def test_repeated_passages_are_cut_once(spark, nothing):
    rng = random.Random(8)
    say = lambda n: " ".join(words(rng, 9).capitalize() + "." for _ in range(n))
    shared = say(7)
    rows = [(i, f"{say(4)} {shared}\n{say(3)}", "x", "y") for i in range(6)] + [(7, None, "x", "y"), (8, "", "x", "y")]
    found = {r.doc_id: r for r in passages.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[0].text == rows[0][1] and found[7].text is None and found[8].text == ""
    for i in range(1, 6):
        assert found[i].n_removed == 63 and found[i].text == rows[i][1].replace(shared + "\n", "")
    assert passages.drop_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("mark", ["", "."])
def test_long_passages_without_inner_marks_share_a_run(mark):
    rng, hashes = random.Random(4), passages.MarkedHashes()
    for _ in range(300):
        shared = words(rng, 51) + mark
        one, other = (passages.sentence_runs(f"{words(rng, 30)}{mark} {shared} {words(rng, 30)}", hashes)[0] for _ in range(2))
        assert len(np.intersect1d(one, other))


def test_runs_of_many_texts_are_those_of_each():
    rng, hashes = random.Random(5), passages.MarkedHashes()
    texts = [None, "", " "] + [" " * (i % 2) + words(rng, i % 45) + ".;x"[i % 3] + " " + words(rng, i % 14) for i in range(200)]
    together = np.stack(passages.sentence_runs(texts, hashes)[1:], axis=1).tolist()
    alone = [[i, *place] for i, text in enumerate(texts)
             for place in np.stack(passages.sentence_runs(text, hashes)[2:], axis=1).tolist()]
    assert sorted(together) == sorted(alone) and len(alone) > 200


def test_passages_of_very_many_texts_stay_once(spark, monkeypatch):
    rng = random.Random(6)
    say = lambda n: " ".join(words(rng, 9).capitalize() + "." for _ in range(n))
    shared, rare = say(5), say(5)
    rows = [(i, f"{say(3)} {shared if i % 10 else rare} {say(3)}", "x", "y") for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = []
    for often in (1000, 50, 1):  # all runs, the shared ones, and none are held by very many rows
        monkeypatch.setattr(passages, "_OFTEN", often)
        got.append({r.doc_id: r.n_removed for r in passages.drop_repeated_passages(docs).collect()})
    assert got[0] == got[1] == got[2] == {i: 0 if i < 2 else 45 for i in range(60)}


def test_personal_data_places(spark):
    # Addresses and numbers made up for the test; the card number only passes the check digit.
    text = ("é a.b@c.example_d@e.example, 10.0.0.1 and 1.2.3.999; card 4111 1111 1111 1111 or 4111111111111112, "
            "call +1 (555) 010-9999.")
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "1 " * 60_000 + "x" * 60_000)], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in privacy.personal_spans(docs).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in found[1]] == [
        ("email", "a.b@c.example"), ("email", "_d@e.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999")]
    assert found[2] == found[3] == found[4] == []


def test_disclosing_words_are_found(spark):
    # A made-up nickname that occurs only beside one made-up address.
    rows = [(i, f"{w} zorblax writes from zed@mail.example about {w} today") for i, w in enumerate(("rain", "snow", "wind", "hail"))]
    docs = spark.createDataFrame(rows + [(9 + i, f"{w} writes from home about news today") for i, w in enumerate(["rain"] * 300)],
                                 "doc_id long, text string")
    found = privacy.personal_spans(docs)
    assert {s.value for r in found.collect() for s in r.spans} == {"zorblax", "zed@mail.example"}
    clean = found.join(docs, "doc_id").where("doc_id = 1").select(privacy.redact(F.col("text"), F.col("spans"))).first()[0]
    assert clean == "snow [term] writes from [email] about snow today"


def test_disclosing_words_are_found_in_copied_texts(spark):
    # A made-up nickname beside one made-up address, in four texts with ten copies each.
    told = [f"{w} zorblax writes from zed@mail.example about {w} today" for w in ("rain", "snow", "wind", "hail")] * 10
    rest = [f"{'abcdefghij'[i % 10] * 4}{'klmnopqrst'[i // 10] * 4} writes from home about news today" for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(told + rest)), "doc_id long, text string")
    found = privacy.personal_spans(docs).collect()
    assert {s.value for r in found for s in r.spans} == {"zorblax", "zed@mail.example"}
    assert sum(len(r.spans) for r in found) == 80


def test_short_names_far_from_an_address_are_found(spark):
    # A made-up name that occurs only in texts with one made-up address, a paragraph away.
    rest = "news from home about the weather of today and the roads of the town " * 4
    told = [f"Lee went out in the {w}.\n{rest}\nWrite to zed@mail.example" for w in ("rain", "snow", "wind", "hail")]
    others = [f"{a * 4}{b * 4} went out in the rain, snow, wind or hail. Write to us: {rest}" for a in "abcdefghij" for b in "klmnopqrst"]
    docs = spark.createDataFrame(list(enumerate(told + others)), "doc_id long, text string")
    found = privacy.personal_spans(docs).collect()
    assert {s.value for r in found for s in r.spans} == {"Lee", "zed@mail.example"}


def test_many_addresses_in_one_text(spark):
    # Made-up addresses, with a character beyond the basic plane between them.
    text = "".join(f"a{i}@mail{i}.example \U0001F600 " for i in range(20_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = privacy.personal_spans(docs).first().spans
    assert [(s.start, s.end, s.value) for s in spans] == [(*m.span(), m[0]) for m in re.finditer(r"[^ ]+@[^ ]+", text)]
    assert spans[1].around == " \U0001F600   \U0001F600 "


def test_disclosing_words_of_rows_that_share_an_id(spark):
    # A made-up nickname beside one made-up address; all rows have one id, or none.
    told = [f"{w} zorblax writes from zed@mail.example" for w in ("rain", "some snow", "a bit of wind", "hail")]
    rest = [f"{a * 4}{b * 4} writes from home" for a in "abcdefghij" for b in "klmnopqrst"]
    docs = spark.createDataFrame([(i, t) for i in (7, None) for t in told] + [(7, t) for t in rest], "doc_id long, text string")
    found = privacy.personal_spans(docs).collect()
    places = sorted((s.start, s.end) for r in found for s in r.spans if s.kind == "term")
    assert places == sorted(re.search("zorblax", t).span() for t in told * 2)
    assert len(found) == len(told) * 2 + len(rest)
    assert privacy.personal_spans(docs.where("false")).count() == 0


def test_slopes_of_the_attention_model():
    rng = np.random.default_rng(2)
    bags, labels = [rng.random((n, quality.FEATURES)) for n in (1, 3, 2)], np.array([0, 1, 1])
    model = quality.fit(bags, labels, epochs=1)
    x, starts = np.concatenate(bags), np.array([0, 1, 4])
    loss = lambda: -np.mean(np.log(np.where(labels, s := model.forward(x, starts)["score"], 1 - s)))
    slopes = model.gradients(x, starts, labels)
    for name, at in (("encode", (3, 2)), ("view", (1, 1)), ("gate", (2, 0)), ("attend", (3,)), ("score", (5,))):
        before = model.weights[name].copy()
        model.weights[name][at] += 1e-5
        up = loss()
        model.weights[name][at] -= 2e-5
        assert slopes[name][at] == pytest.approx((up - loss()) / 2e-5, rel=1e-3, abs=1e-8)
        model.weights[name] = before


def test_quality_on_held_out_rows(spark, sf001):
    scored = quality.document_quality(spark, sf001).where("held_out")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    right = scored.join(labels, "doc_id").selectExpr("avg(int(predicted = quality))").first()[0]
    assert right >= 0.95


def test_texts_without_labels_score_in_the_middle(docs, spark):
    model = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.score_texts(docs, model).collect()} == {0.5}


def test_quality_keeps_columns_with_its_own_names(spark):
    docs = spark.createDataFrame([(i, "plain words " * i, "a", 0.5, "b") for i in range(1, 9)],
                                 "doc_id long, text string, label string, _score double, label_id string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 9)], "doc_id long, quality int")
    kept = quality.drop_poor_texts(docs, labels, good=0.0)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.collect()))
    assert kept.columns == docs.columns and quality.drop_poor_texts(docs.where("false"), labels).count() == 0
