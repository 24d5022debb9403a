"""Similar documents, hard negatives and token alignment against brute force, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nblens.llm import alignment, minhash, negatives, tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, key string, bands int, root string, row int, links string"


def shingles(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def components(sets: list[frozenset], percent: int) -> list[int]:
    root = list(range(len(sets)))
    holders = defaultdict(list)
    for i, own in enumerate(sets):
        common = Counter(j for s in own for j in holders[s])
        for s in own:
            holders[s].append(i)
        for j, n in common.items():
            if 100 * n >= percent * (len(own) + len(sets[j]) - n) and root[i] != root[j]:
                old, new = sorted((root[i], root[j]))[::-1]
                root = [new if r == old else r for r in root]
    return root


@pytest.fixture(scope="module")
def near_copies() -> list[str | None]:
    """Made-up texts: chains and crowds of near copies, short, empty and very long ones."""
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts: list[str | None] = [None, "", " \n", "one two", "One  TWO", "one two three", "é ß", "É ß", "a b c d e"]
    for size in (30, 60, 200, 900):
        words = draw.choices(vocabulary, k=size)
        for _ in range(12):  # each changes the one before it, so the ends of the chain aren't alike
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(max(1, size // 90)):
                words[draw.randrange(size)] = draw.choice(vocabulary)
    crowd = draw.choices(vocabulary, k=150)
    for i in range(300):
        texts.append(" ".join([*crowd[:i % 149], f"x{i}", *crowd[i % 149 + 1:]]))
    for i in range(200):  # most of these share nine tenths of their words, yet are too far apart
        own = {draw.randrange(150): f"y{i}-{n}" for n in range(i % 9)}
        texts.append(" ".join(own.get(n, w) for n, w in enumerate(reversed(crowd))))
    long = " ".join(draw.choices(vocabulary, k=150_000))
    return [*texts, long, long + " end", texts[20]]


def test_similar_documents(spark, near_copies):
    rows = [(i, t, "clash", 1, "clash", 2, None) for i, t in enumerate(near_copies)]
    found = {r.doc_id: r for r in minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    sets = [shingles(t) for t in near_copies]
    expected = components(sets, 85)
    assert len(set(expected)) < 0.5 * len(expected)
    for i, own in enumerate(sets):
        assert (found[i].n_shingles, found[i].component_id, found[i].kept) == (len(own), expected[i], expected[i] == i)


def test_similar_documents_without_ids_and_repeated(spark):
    rows = [(None, "a b"), (None, None), (3, "a b"), (3, "a b"), (4, "c"), (None, "d")]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in found) == Counter(
        {(None, 3, False): 1, (3, 3, True): 2, (4, 4, True): 1, (None, None, True): 2})
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert minhash.near_duplicates(empty).columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert minhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("size", [1, 3, 40, 5000])
def test_sketches_are_full_and_estimate_similarity(size):
    draw = np.random.default_rng(size)
    errors = []
    for _ in range(20):
        hashes = draw.integers(0, 1 << 63, 3 * size, dtype=np.uint64)
        sets = np.concatenate([hashes[:2 * size], hashes[size:]])
        filled = minhash.sketches(np.repeat([0, 1], 2 * size), sets, 2, 192)
        assert (filled < minhash._EMPTY).all()
        errors.append((filled[0] == filled[1]).mean() - 1 / 3)
    assert abs(np.mean(errors)) < 0.04


def best_negatives(rows: list[tuple], anchors: set, k: int) -> set:
    out = set()
    for anchor, label, own in (r for r in rows if r[0] in anchors):
        scored = sorted((-int(v @ own), i, other) for i, other, v in rows if i != anchor and len(v) == len(own))
        for top, positive, _ in [x for x in scored if x[2] == label][:k]:
            fits = [x for x in scored if x[2] != label and -80 * top <= -100 * x[0] <= -100 * top][:k]
            out |= {(anchor, positive, n, i, -top, -s) for n, (s, i, _) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("dims, spread", [(3, 0.1), (20, 1.0), (64, 0.3)])
def test_hard_negatives(spark, monkeypatch, dims, spread):
    monkeypatch.setattr(negatives, "SHARD_ROWS", 300)
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", 20)
    draw = np.random.default_rng(dims)
    vectors = draw.normal(size=(5, dims))[draw.integers(0, 5, 900)] + spread * draw.normal(size=(900, dims))
    vectors[200:300] = vectors[7]  # ties
    labels = np.where(np.arange(900) < 600, 1, draw.integers(0, 4, 900))
    odd = [(2000, None, 1), (2010, [1.0] * dims, None), (2020, [None] + [1.0] * (dims - 1), 1), (2030, [float("nan")] * dims, 2),
           (2040, [1e300] * dims, 2), (2050, [], 1), (None, [1.0] * dims, 1), (2060, [1.0, 1.0], 1), (2061, [1.0, 1.0], 1),
           (2062, [0.9, 1.0], 2), (2070, [0.0] * dims, 1)]
    table = spark.createDataFrame([(i, v.tolist(), int(n)) for i, (v, n) in enumerate(zip(vectors, labels, strict=True))] + odd,
                                  "vec_id long, embedding array<double>, label int")
    clashing = table.withColumns({"vector": F.lit("clash"), "dims": F.lit(0), "window": F.lit(1)})
    found = [tuple(r) for r in negatives.mine(clashing.union(clashing.limit(50)), F.col("vec_id") % 10 == 0).collect()]
    good = []
    for r in table.collect():
        v = r.embedding
        if r.vec_id not in (None, 2040) and r.label is not None and v and None not in v and np.isfinite(v).all():
            good.append((r.vec_id, r.label, np.floor(256 * np.array(v))))
    expected = best_negatives(good, {i for i, _, _ in good if i % 10 == 0}, 5)
    assert (2060, 2061, 1, 2062, 131072, 124416) in expected
    assert len(found) == len(expected) and set(found) == expected


def test_hard_negatives_of_nothing(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.mine(table, F.lit(True)).count() == 0


def test_token_alignment(spark):
    draw = random.Random(8)
    # Made-up texts: "▁" is read as a space by one side, so its text has no tokens.
    texts = [None, "", " ", "Hello world", "naïve café 中文字 🙂🙂", "a▁b", "<|endoftext|> <s> </s> <0x0A>", "\x00\x01\r\n\t \t",
             " " * 5000, "ab" * 3000, "é ﬁ \xa0 　x", "I'll they're  it 's", "  two  spaces  ", "end ", "   "]
    texts += ["".join(draw.choices("abc déΩ中\n'1. ", k=draw.randrange(400))) for _ in range(60)] + [texts[3]]
    rows = [(i, t, "clash", 1, "clash", 2, None) for i, t in enumerate(texts)]
    path_a, path_b = (tokens.vocabulary_path(n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = {r.doc_id: r for r in alignment.align(spark.createDataFrame(rows, SCHEMA).repartition(3), path_a, path_b).collect()}

    side_a, side_b = alignment.ByteLevel(path_a), alignment.Pieces(path_b)
    library_a = Tokenizer.from_file(path_a)
    library_a.encode_special_tokens = True
    groups, docs = {}, Counter()
    for i, text in enumerate(texts):
        groups[i] = []
        if not text or "▁" in text:
            continue
        sides = [v.ids(text).tolist() for v in (side_a, side_b)]
        assert sides == [library_a.encode(" " + text, add_special_tokens=False).ids, side_b.model.encode(text)]
        ends = [np.cumsum([len(v.entries[t]) for t in ids]).tolist() for v, ids in zip((side_a, side_b), sides, strict=True)]
        assert all(b"".join(v.entries[t] for t in ids) == b" " + text.encode()
                   for v, ids in zip((side_a, side_b), sides, strict=True))
        start = 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups[i].append([[t for t, e in zip(ids, at, strict=True) if start < e <= cut]
                              for ids, at in zip(sides, ends, strict=True)])
            start = cut
        docs.update({(a, b) for x, y in groups[i] for a in x for b in y})
    most = defaultdict(int)
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    for i, own in groups.items():
        links = [(a, b) for x, y in own for a in x for b in y]
        spelled = ";".join("|".join(",".join(map(str, side)) for side in group) for group in own)
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (
            sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), len(links))
        assert r.groups_sha256 == (sha256(spelled.encode()).hexdigest() if own else "")
        assert (r.n_best, r.count_sum) == (sum(docs[x] == most[x[0]] for x in links), sum(docs[x] for x in links))
    assert alignment.align(spark.createDataFrame([], SCHEMA), path_a, path_b).count() == 0


def test_large_groups_are_linked_by_distinct_ids(monkeypatch):
    a, b = np.arange(12) % 3, np.arange(12) % 2
    groups = alignment.Groups(*(np.array(x) for x in ([0, 10], [10, 2], [0, 9], [9, 3])))
    few = alignment.linked_ids(a, b, groups, np.array([0, 0]))
    monkeypatch.setattr(alignment, "LARGE_GROUP", 20)
    assert all((x == y).all() for x, y in zip(few, alignment.linked_ids(a, b, groups, np.array([0, 0])), strict=True))
    assert few[3].sum() == 96
