"""Operators on documents against brute force, on small made-up rows with nulls, ties and repeats."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nblens.llm import language_model, mixing, packing, quality, repeats, simhash, token_files, tokens, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, doc string, tie int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents() -> list[tuple]:
    draw = random.Random(5)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("", "n", "st", "é", ",")] + ["the", "of", "and"]
    shared = " ".join(draw.choices(words, k=45))
    texts: list[str | None] = [None, "", " \n\t ", "one", "The  end", "one<|endoftext|> two", "|" * 400, "spam spam\n" * 60, shared, shared]
    for i in range(60):
        body = " ".join(draw.choices(words, k=draw.randrange(5, 300)))
        texts.append(body + ("\n" + shared + "\x0b tail" if i % 7 == 0 else ""))
    texts += [texts[20], texts[20] + " x", " ".join(draw.choices(words, k=5000))]
    sources = ["b", "a", None, "ü", "a", "Z"]
    rows = [(i, t, "en", sources[i % 6], len(t or ""), "clash", "clash", 1) for i, t in enumerate(texts)]
    return [*rows, rows[12], (None, "no id here at all", None, "a", 17, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def test_mix_meets_targets(documents, rows):
    taken = mixing.mix_counts(documents).collect()
    assert len(taken) == len(rows)
    size = Counter()
    for _, text, _, source, *_ in rows:
        size[source] += len(words_of(text))
    order = sorted((s for s in size if s is not None)) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, open_ = {}, 1.5 * sum(size.values()), set(order)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * size[s]}
        if not full:
            target |= {s: level * weight[s] for s in open_}
            break
        target |= {s: 2.0 * size[s] for s in full}
        left -= sum(2 * size[s] for s in full)
        open_ -= full
    source_of = {r[0]: r[3] for r in rows}
    mixed = Counter()
    for r in taken:
        source = source_of[r.doc_id]
        assert r.source_size == size[source] and r.target == pytest.approx(target[source])
        assert r.taken <= 2 * r["size"]
        mixed[source] += r.taken
    assert all(abs(mixed[s] - target[s]) <= 2 for s in order)


def test_mixed_texts_hold_the_taken_words(documents):
    counts = mixing.mix_counts(documents).agg(F.sum("taken")).first()[0]
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    assert sum(len(words_of(r.text)) for r in mixed.collect()) == counts


def test_repeated_passages(documents, rows):
    distinct = sorted({(r[0] is None, r[0] or 0, r[1] or "") for r in rows})
    seen, kept = set(), {}
    for missing, doc_id, text in distinct:
        own, gone = words_of(text), set()
        for i in range(len(own) - 19):
            window = tuple(own[i:i + 20])
            if window in seen:
                gone |= set(range(i, i + 20))
            seen.add(window)
        kept[None if missing else doc_id] = [w for i, w in enumerate(own) if i not in gone]
    found = repeats.remove_repeats(documents).select("doc.doc_id", "kept_text", "n_words", "n_removed").collect()
    assert len(found) == len(rows)
    assert sum(r.n_removed for r in found) > 500
    for r in found:
        assert words_of(r.kept_text) == kept[r.doc_id]
        assert r.n_words - r.n_removed == len(kept[r.doc_id])


def test_windows_around_a_frequent_phrase_are_spread(spark):
    draw = random.Random(4)
    # Made-up texts: one phrase with other words around it each time, and one text that stands twice.
    def anchor(phrase: str) -> int:
        values = words.word_values(np.frombuffer(phrase.encode(), dtype=np.uint8))
        return int(repeats.slice_windows(np.array([0]), np.array([0]), [values], 5).anchors[0])

    phrase = min((f"see note {i} for more" for i in range(500)), key=anchor)  # the smallest run around it
    texts = [" ".join([*(str(draw.random()) for _ in range(20)), phrase, *(
        str(draw.random()) for _ in range(20))]) for _ in range(2000)]
    table = spark.createDataFrame([*enumerate(texts), (5000, texts[3])], "doc_id long, text string").repartition(2)
    rows = repeats.keyed(table).select("id", "tie", "text")
    frequent = repeats.frequent_anchors(rows, 20, 32)
    assert 1 <= len(frequent) <= 8 * 32
    sizes = {}
    for r in rows.mapInArrow(repeats._window_rows(20, 32, frequent), repeats.STRETCHES).collect():
        sizes[r.bucket] = sizes.get(r.bucket, 0) + len(r.hashes) // 8
    assert max(sizes.values()) < 1.3 * sum(sizes.values()) / 32
    removed = {r.doc_id: r.n_removed for r in repeats.remove_repeats(table).select("doc.doc_id", "n_removed").collect()}
    assert removed.pop(5000) == 45 and not any(removed.values())


def test_near_duplicates(documents, rows):
    found = simhash.near_duplicates(documents).collect()
    assert len(found) == len(rows)
    prints = {r.fingerprint for r in found}
    root = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[p]] == root[p] for p in prints):
            break
    first = {}
    for r in found:
        if r.doc_id is not None:
            first[root[r.fingerprint]] = min(first.get(root[r.fingerprint], r.doc_id), r.doc_id)
    assert all(r.component_id == first.get(root[r.fingerprint]) for r in found)
    kept = simhash.keep_one_of_each(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(root.values()))


@pytest.mark.parametrize("rows_, distance", [(1000, 3), (10**8, 3), (10**11, 3), (10**6, 5)])
def test_thresholds_cover_every_pair(rows_, distance):
    both = np.full((64, 64), rows_ / 4.0)
    np.fill_diagonal(both, rows_ / 2)
    parts = simhash.thresholds(rows_, both, distance)
    draw = random.Random(3)
    for _ in range(500):
        flipped = set(draw.sample(range(64), distance))
        assert any(len(flipped & set(bits)) <= t for bits, t in parts)


def test_quality_counts(documents, rows):
    found = quality.judge(documents).select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                            "n_repeat_words", "kept").collect()
    texts = {r[0]: r[1] or "" for r in rows}
    for r in found:
        text, own = texts[r.doc_id], words_of(texts[r.doc_id])
        runs = Counter(zip(own, own[1:], own[2:], strict=False))
        twice = {i + k for i, run in enumerate(zip(own, own[1:], own[2:], strict=False)) if runs[run] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words_of(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice))
        assert r.kept <= (len(own) >= 50 and 2 * len(twice) <= len(own))
    assert quality.keep_good(documents).columns == documents.columns


def test_stop_words_count_only_in_languages_with_a_list(spark):
    # Made-up prose without any listed stop word.
    russian = " ".join(f"слово{i} дерево{i * 7} река{i * 3}" for i in range(70))
    rows = [(1, russian, "ru"), (2, russian, None), (3, russian, "en"), (4, russian, "EN-gb"), (5, "one " * 80, "ru")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality.keep_good(table).collect()} == {1, 2}


@lru_cache
def library_tokenizer(name: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokens.vocabulary_path(name))


def whole_ids(name: str, text: str | None, plain: bool = False) -> bytes:
    tokenizer = library_tokenizer(name)
    tokenizer.encode_special_tokens = plain
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4").tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("text", [
    "it's I'm x'll 'll", "a  b   c\n\n d", "  x  y　\n z", "café café É e ́", "a\x1cb \x1c c", "½ 12 ab12",
    "<|endoftext|> foo<|endoftext|>", "", "  ", "  tail  ", "the!!the a_b", "ΣΑΣ ǅ İ", " one", "\none", " \none", "\n one",
    "one\ntwo", "one \ntwo", "one\n two", "one\n\ntwo", "one \ttwo", "one\t two", "one\ttwo three\t", "one\n", "\n", " ",
    "a word, another; \"third\"\nword, it's", "\r\none\r\ntwo\r\n", "字" * 5000 + " 字"])
def test_pieces_encode_like_whole_texts(name, text):
    encoder = tokens.Encoder.of(tokens.vocabulary_path(name))
    for _ in range(2):  # the second time from memory
        assert encoder.encode(text) == whole_ids(name, text, plain=True)[:-4]
        assert encoder.encode_special(text) == whole_ids(name, text)[:-4]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_of_a_column(name, monkeypatch):
    # Made-up texts of spaces, marks, combining characters and names of special tokens.
    draw = random.Random(7)
    parts = [*" \n\t\x1c\x85\xa0\u2003\u3000\u201c'.,(<=09aAbsSéÀ×ñΣς漢\u0301\u0338\u0307İI", " the", "'s", "😀", ". ", " a"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(3000)]
    texts += [None, "", "one <|endoftext|> two", "the end " * 2000, None]
    monkeypatch.setattr(tokens, "CUT_BYTES", 5000)
    encoder = tokens.Encoder(tokens.vocabulary_path(name))
    looked_up = []
    monkeypatch.setattr(encoder.pieces, "find", lambda x: looked_up.append(x) or encoder.piece_ids(x))
    assert encoder.encode_column(pa.array(texts)[1:], 2).to_pylist() == [whole_ids(name, x) for x in texts[1:]]
    assert len(looked_up) == len(set(looked_up))


def test_encoder_memory_is_bounded_by_bytes(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 10_000)
    encoder = tokens.Encoder(tokens.vocabulary_path("byte_bpe_50k.json"))
    text = " ".join(f"word{i} wörd" for i in range(500)) + " " + "x" * 1000
    assert encoder.encode(text) == whole_ids("byte_bpe_50k.json", text)[:-4]
    memory = encoder.pieces
    assert max(len(memory), len(memory.older)) < 10_000 / tokens.ENTRY_BYTES
    assert max(map(len, memory)) <= tokens.LONGEST_REMEMBERED


def test_packing(documents, rows):
    ids = tokens.with_token_ids(documents, tokens.vocabulary_path("byte_bpe_50k.json"), 2)
    packed = packing.pack(packing.cut_pieces(ids, 256), 256).collect()
    whole = Counter((r[0], whole_ids("byte_bpe_50k.json", r[1])) for r in rows)
    parts, ends = {}, Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id] and len(r.ids) == 4 * r.length
        ends[r.sequence_id] += r.length
        parts.setdefault((r.doc_id, r.start), set()).add(bytes(r.ids))
    assert max(ends.values()) <= 256
    assert len(ends) <= -(-sum(ends.values()) // 256) * 1.02 + 1
    for (doc_id, text), n in whole.items():
        at = sorted(s for d, s in parts if d == doc_id)
        assert text == b"".join(next(iter(parts[doc_id, s])) for s in at)
        assert sum(r.doc_id == doc_id for r in packed) == n * len(at)
        assert all(b - a == 256 for a, b in zip(at[1:], at[2:], strict=False))


def test_fullest_is_exact():
    draw = random.Random(1)
    for _ in range(200):
        counts = np.array([0] + [draw.choice([0, 0, 1, 3]) for _ in range(30)])
        reach = {0}
        for n in np.repeat(np.arange(31), counts).tolist():
            reach |= {r + n for r in reach}
        found = packing.fullest(counts, 40)
        assert sum(found) == max(r for r in reach if r <= 40)
        assert all(found.count(n) <= counts[n] for n in found)


def test_token_files_round_trip(spark, documents, rows, scratch):
    path = f"{scratch}/token-files"
    token_files.write_documents(documents, path, tokens.vocabulary_path("word_bpe_49k.json"), 2)
    found = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda x: (x is not None, x))
    texts, at = {r[0]: r[1] for r in rows}, 0
    for r in found:
        assert r.start == at and bytes(r.ids) == whole_ids("word_bpe_49k.json", texts[r.doc_id])
        at += len(r.ids) // 4


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2**i for i in range(30)] + [1] * 50)
    lengths = token_files.code_lengths(counts, 10)
    assert lengths.max() <= 10 and (0.5 ** lengths).sum() == 1
    assert (token_files.code_lengths(np.array([1, 1, 2, 4]), 18) == [3, 3, 2, 1]).all()


def test_language_model(documents, rows):
    held_out = F.coalesce(F.col("doc_id") % 7 == 2, F.lit(False))
    found = language_model.score(documents, held_out).collect()
    low = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    own = {r[0]: [*words_of((r[1] or "").translate(low)), None] for r in rows}
    counts = Counter(w for r in rows if r[0] is None or r[0] % 7 != 2 for w in own[r[0]])
    total, kinds = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    for r in found:
        base = sum(np.log10((counts[w] + 1) / (total + kinds + 1)) for w in own[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(own[r.doc_id]), sum(counts[w] > 0 for w in own[r.doc_id]))
        assert r.score < 0


def test_rare_words_depend_on_the_words_before(spark):
    draw = random.Random(8)
    # Made-up words with one ending, too many to be classes of their own; each is followed by its partner.
    first, second = ([f"{kind}{i}ing" for i in range(300)] for kind in "xy")
    texts = [" ".join(f"{first[i]} {second[i]}" for i in draw.choices(range(300), k=200)) for _ in range(600)]
    pairs = " ".join(f"{a} {b}" for a, b in zip(first, second, strict=True))
    mixed = " ".join(f"{a} {b}" for a, b in zip(first, second[7:] + second[:7], strict=True))
    rows = [*enumerate(texts), (1000, pairs), (1001, mixed)]
    found = language_model.score(spark.createDataFrame(rows, "doc_id long, text string").repartition(2),
                                 F.col("doc_id") >= 1000).where("held_out").collect()
    score = {r.doc_id: r.score for r in found}
    assert score[1000] > score[1001] + 60


def test_leaves_of_a_class_add_up_to_one():
    counts = np.arange(20, 0, -1)
    tree = language_model.Tree.of(np.repeat([300, 301], 10), counts, np.full(language_model.CLASSES, 2.0))
    model = language_model.WordModel.unigram(tree)
    before = np.array([[language_model.START], [520]])
    own = np.flatnonzero(tree.class_of == 300)
    even = [np.exp(model.log_probability(tree, before, own[i:i + 1])) for i in range(len(own))]
    assert np.allclose(even, np.append(2, counts[:10]) / (2 + counts[:10].sum()), atol=1e-5)
    model.node[:] += np.random.default_rng(1).normal(size=model.node.shape)
    assert sum(np.exp(model.log_probability(tree, before, own[i:i + 1])) for i in range(len(own))) == pytest.approx(1, abs=1e-4)


def test_frequent_words_have_short_ways():
    counts = np.array([1 << i for i in range(16, 0, -1)])
    tree = language_model.Tree.of(np.full(16, 300), counts, np.ones(language_model.CLASSES))
    depth = tree.depth[language_model.CLASSES + 1:]
    assert (np.diff(depth) >= 0).all() and (depth * counts).sum() < 2.1 * counts.sum()


def test_texts_are_cut_into_words_together(monkeypatch):
    texts = ["One two", None, "", "three " * 9, " four\n", "\u00e9 two"]
    monkeypatch.setattr(language_model, "RUN_BYTES", 12)
    runs = list(language_model.token_runs(pa.array(["left out", *texts]).slice(1)))
    assert len(runs) > 2 and sum(n for n, _, _ in runs) == len(texts)
    values, endings = (np.concatenate(x) for x in list(zip(*runs, strict=True))[1:])
    ends = np.flatnonzero(endings == language_model.END)
    found = [x[:-1].tolist() for x in np.split(values, ends + 1)[:-1]]
    assert found == [language_model.words_and_endings(np.frombuffer((t or "").encode(), np.uint8))[0].tolist() for t in texts]


def test_empty_tables(spark, nothing, scratch):
    assert mixing.mix_counts(nothing).count() == 0
    assert mixing.mix_documents(nothing).count() == 0
    assert repeats.without_repeats(nothing).count() == 0
    assert simhash.keep_one_of_each(nothing).count() == 0
    assert quality.keep_good(nothing).count() == 0
    assert packing.pack(nothing.selectExpr("doc_id", "1L AS length")).count() == 0
    assert language_model.score(nothing, F.lit(False)).count() == 0
    token_files.write_documents(nothing, f"{scratch}/no-tokens", tokens.vocabulary_path("word_bpe_49k.json"), 2)
    assert token_files.read_tokens(spark, f"{scratch}/no-tokens").count() == 0


def test_pipeline_stages(spark, documents):
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == documents.columns
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() > 0


def test_digest_of_kept_words():
    raw = np.frombuffer(b"a b  c\nd ", dtype=np.uint8)
    text, n, gone = repeats.cut_words(raw, np.array([1]), np.array([1]), 2)
    assert (text, n, gone) == (b"a d ", 4, 2)
    assert hashlib.sha256(text).digest() and zlib.crc32(text)
