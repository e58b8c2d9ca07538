"""Ranked search, SimHash groups and token alignment on small made-up tables, against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lmframe.llm import alignment, common, ranked_search, simhash

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Extra columns with names that the operators use themselves.
SCHEMA = "doc_id long, text string, id string, score string, rank string, n string, row string, component string"


def made_up(rng: random.Random, n: int) -> str:
    return "".join(rng.choice("abcdeÉü") * rng.randrange(1, 3) + rng.choice([" ", "  ", ", ", "\n", "-"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    long = [made_up(rng, n) for n in (1, 3, 8, 20, 60, 300, 5000)]
    near = [long[4] + " end" + str(i) for i in range(6)] + [long[5].replace("a ", "b ", i) for i in range(1, 9)]
    return [None, "", " \t", "!?", *long, *near, long[3], long[3].upper(), "<|endoftext|> and <s>", "full width Ａ", "▁"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(200 - i, t, *"abcdef") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6], (None, texts[7], *"abcdef")], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(UPPER))


def best_by_hand(docs: list[tuple], items: dict, k: int) -> list[tuple]:
    held = [(i, Counter(words(t))) for i, t in docs if words(t)]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    found = []
    for item, terms in items.items():
        scored = []
        for doc, counts in held:
            m = 10 + 90 * counts.total() * n_docs // n_terms
            score = 0
            for term in terms & counts.keys():
                df = sum(term in c for _, c in held)
                score += (math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                          * (10**9 * counts[term] // (1000 * counts[term] + 8 * m)))
            if score and doc is not None:
                scored.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_pairs", [100_000, 5])
def test_ranked_search_finds_the_best_documents(spark, docs, block_pairs, monkeypatch):
    monkeypatch.setattr(ranked_search, "CELLS", 20)  # few rows at a time
    items = [(1, "A b, aa bb"), (2, "éé É cc"), (3, None), (4, "!!"), (5, "nowhere"), (1, "A b, aa bb"), (None, "a"), (6, "end3 dd")]
    table = spark.createDataFrame(items, "item_id long, text string")
    terms = {i: set(words(t)) for i, t in items if i is not None}
    want = best_by_hand([(r.doc_id, r.text) for r in docs.collect()], terms, 4)
    got = ranked_search.search(docs, table, k=4, block_pairs=block_pairs)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == want


def test_ranked_search_of_empty_tables(spark, docs, nothing):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(nothing, items).count() == 0
    assert ranked_search.search(docs, items.where("false")).count() == 0


def fingerprint_by_hand(text: str | None, size: int = 3) -> int:
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    runs = [" ".join(w[i:i + size]) for i in range(max(1, len(w) - size + 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def reachable(prints: dict[int, int], distance: int) -> dict[int, int]:
    root = {i: i for i in prints}
    for _ in prints:
        for i, a in prints.items():
            root[i] = min(root[j] for j, b in prints.items() if (a ^ b).bit_count() <= distance)
    return root


def test_similar_fingerprints(docs, nothing):
    rows = docs.collect()
    prints = {r.doc_id: fingerprint_by_hand(r.text) for r in rows if r.doc_id is not None}
    root = reachable(prints, 2)
    got = simhash.similar_fingerprints(docs)
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    same = next(r.doc_id for r in rows if r.doc_id and r.text == next(x.text for x in rows if x.doc_id is None))
    want = [(r.doc_id, f"{fingerprint_by_hand(r.text):016x}", root[r.doc_id or same]) for r in rows]
    assert sorted(str(tuple(r)) for r in got.collect()) == sorted(map(str, want))
    assert simhash.similar_fingerprints(nothing).count() == 0


def test_all_links_within_the_distance(spark):
    rng = random.Random(9)
    base = [rng.getrandbits(64) for _ in range(12)]
    prints = {i: p for i, p in enumerate({b ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(6))}) for b in base for _ in range(9)})}
    table = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()], "id long, fingerprint long")
    links = simhash.fingerprint_links(table).collect()
    assert all((prints[r.a] ^ prints[r.b]).bit_count() <= 2 for r in links)
    root = {i: i for i in prints}
    for _ in prints:
        for r in links:
            root[r.a] = root[r.b] = min(root[r.a], root[r.b])
    assert root == reachable(prints, 2)
    with pytest.raises(ValueError):
        simhash.fingerprint_links(table, 3)


def test_lookup_of_frequent_and_rare_keys(spark):
    rows = spark.range(1000).selectExpr("id", "if(id < 700, 0, id) as key")
    lookup = rows.groupBy("key").agg(F.count("*").alias("n")).withColumn("label", F.col("key") * 2)
    got = common.join_counted(rows, lookup, "key", most=10)
    assert got.columns == ["key", "id", "label"] and got.count() == 1000 and got.where("label <> 2 * key").isEmpty()


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def aligned_by_hand(text: str | None, tokenizers, overlapping: bool) -> tuple:
    """Tokens, groups and links of a text; each token as (id, start, end) in bytes."""
    first, second = tokenizers
    if not text:
        return [], [], [], []
    whole = (" " + text).encode()
    encoded = first.encode(" " + text, add_special_tokens=False)
    letters = {letter: byte for byte, letter in alignment.byte_letters().items()}
    sides = []
    for ids, data in ((encoded.ids, [bytes(letters[c] for c in t) for t in encoded.tokens]),
                      (ids := second.encode(text), [bytes([int(p[3:-1], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
                                                    for p in map(second.id_to_piece, ids)])):
        if b"".join(data) != whole:
            return [], [], [], []
        ends = np.cumsum([len(x) for x in data]).tolist()
        sides.append(list(zip(ids, [0, *ends], ends)))
    a, b = sides
    cuts = sorted({e for *_, e in a} & {e for *_, e in b})
    groups = [tuple([i for i, s, e in side if low <= s and e <= high] for side in sides) for low, high in zip([0, *cuts], cuts)]
    links = [(i, j) for i, s, e in a for j, t, f in b if (s < f and t < e if overlapping else e == f)]
    return a, b, groups, links


@pytest.mark.parametrize("overlapping", [False, True])
def test_token_alignment(overlapping, docs, nothing, tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "TOGETHER", 300)
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", 20)
    small = docs.where("text is null or length(text) < 2000")
    by_hand = [(r.doc_id, *aligned_by_hand(r.text, tokenizers, overlapping)) for r in small.collect()]
    count = Counter(pair for *_, links in by_hand for pair in links)
    highest = {}
    for (_, j), n in count.items():
        highest[j] = max(n, highest.get(j, 0))
    want = [(i, len(a), len(b), len(groups), len(links), sum(count[p] == highest[p[1]] for p in links), sum(count[p] for p in links),
             hashlib.sha256(";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups).encode()).hexdigest() if groups else "")
            for i, a, b, groups, links in by_hand]
    got = alignment.aligned_tokens(small, overlapping=overlapping)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(str(tuple(r)) for r in got.collect()) == sorted(map(str, want))
    assert alignment.aligned_tokens(nothing).count() == 0


def test_gallop_equals_binary_search():
    rng = np.random.default_rng(1)
    for n, m in ((1, 1), (3, 500), (400, 401), (90, 1000)):
        a, b = (np.unique(np.append(rng.integers(0, 2000, k), 2000)) for k in (n, m))
        at_a, at_b, of_a, of_b = alignment.overlaps(a, b)
        assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
        starts = lambda x: np.concatenate([[0], x[:-1]])
        i, j = np.nonzero((starts(a)[:, None] < b[None]) & (starts(b)[None] < a[:, None]))
        assert sorted(zip(of_a.tolist(), of_b.tolist())) == sorted(zip(i.tolist(), j.tolist()))
