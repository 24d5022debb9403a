"""Scoring texts with a log-bilinear language model.

The model predicts the class of the next word from the two words before it: the most frequent
words are classes of their own, the end of a text is one, and all other words go by their last
two bytes.  Within such a class the word is predicted from the two words themselves, by a Huffman
tree whose leaves are the class's frequent words and one for all its others.  The number of words
with vectors and leaves grows with the training texts, the work per word only with the depth of its
leaf, which is small for frequent words.  The other words share their leaf by smoothed frequency, so
the probabilities of all words, unseen ones included, add up to one.

Class vectors are trained by noise-contrastive estimation, the tree's by logistic regression at its
nodes, each Spark task on all training texts of its partition, and averaged by their number of
words.  They start out as the unigram model.  Scores are normalised exactly: over classes by matrix
products, and in the tree because the two branches of a node add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nblens.llm.token_files import code_lengths
from nblens.llm.words import text_bytes, word_values_and_ends
from nblens.sources.store import stored

OWN_CLASS = 255
ENDING_CLASSES = 256
CLASSES = OWN_CLASS + 1 + ENDING_CLASSES
END = OWN_CLASS
START = CLASSES  # only ever a context
DIMS = 32
WIDTH = DIMS + 2
NOISE = 64
BATCH = 2048
RATE = 0.1
SLICE_WORDS = 500_000
# Counts of so many frequent words go to every task; those of the others are joined.
SHARED_WORDS = 1 << 19
# So many words, times the square root of the training words, have vectors of their own.
VOCABULARY_GROWTH = 4
WORD_RATE = 0.3
BLOCK_ROWS = 128
MAX_DEPTH = 24
# Texts are cut into words together, about so many bytes at once.
RUN_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def words_and_endings(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of a text's words in lower case (A-Z only), as signed longs, and their ending classes."""
    values, ends = word_values_and_ends(_LOWER[raw])
    return values.view(np.int64), (ends.astype(np.int64) * 40503 >> 7) % ENDING_CLASSES + OWN_CLASS + 1


# Stands after each text as a word of its own: a byte that UTF-8 never holds.
_END_MARK = np.array([32, 255, 32], dtype=np.uint8)
_END_VALUE = words_and_endings(_END_MARK)[0][0]


def token_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The tokens of successive texts: how many texts, the words' values and their ending classes.

    Each text closes with a token of class ``END``.
    """
    raw, bounds = text_bytes(texts)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + RUN_BYTES, side="right")) - 1)
        ends = np.repeat(bounds[a + 1:b + 1] - bounds[a], len(_END_MARK))
        values, endings = words_and_endings(np.insert(raw[bounds[a]:bounds[b]], ends, np.tile(_END_MARK, b - a)))
        endings[values == _END_VALUE] = END
        yield b - a, values, endings
        a = b


class Model(NamedTuple):
    """Vectors of context classes, weights of the two context positions, vectors and biases of predicted classes."""

    context: np.ndarray
    position: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    @classmethod
    def unigram(cls, share: np.ndarray) -> Model:
        draw = np.random.default_rng(1)
        return cls(draw.normal(0, 0.1, (CLASSES + 1, DIMS)).astype(np.float32), np.ones((2, DIMS), np.float32),
                   np.zeros((CLASSES, DIMS), np.float32), np.log(share).astype(np.float32))

    def predict(self, before: np.ndarray) -> np.ndarray:
        last, before_last = ((self.context * self.position[k]).take(before[k], axis=0) for k in (0, 1))
        return last + before_last

    def tables(self) -> Tables:
        target = self.target.T.astype(np.float64)
        last, before_last = ((self.context * self.position[k]) @ target for k in (0, 1))
        last += self.bias
        high, high_before = last.max(axis=1, keepdims=True), before_last.max(axis=1, keepdims=True)
        total = np.exp(last - high) @ np.exp(before_last - high_before).T
        return Tables(last, before_last, np.log(total) + high + high_before.T)


class Tables(NamedTuple):
    """A trained model's scores of all classes after each context class, by position, and the
    logarithm of what they add up to after every pair of context classes.

    A score is a sum over the two positions, so one matrix product gives the totals of all pairs.
    """

    last: np.ndarray
    before_last: np.ndarray
    log_total: np.ndarray

    def log_probabilities(self, before: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Natural logarithms, normalised over all classes."""
        return self.last[before[0], classes] + self.before_last[before[1], classes] - self.log_total[before[0], before[1]]


def _logistic(x: np.ndarray) -> np.ndarray:
    """The logistic function, which takes the place of ``x``."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def _ordered_sums(index: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different values of an ``index`` whose equal values stand together, the sum of the rows of
    each, and their number.  Rows have an even number of columns."""
    last = np.flatnonzero(np.append(index[1:] != index[:-1], True))
    # Running sums are faster than separate ones, and two floats are added at once as a complex number.
    sums = np.cumsum(rows.view(np.complex64), axis=0).take(last, axis=0).view(np.float32)
    sums[1:] -= sums[:-1].copy()
    return index[last], sums, np.diff(last, prepend=-1)


def _sum_rows(index: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    order = np.argsort(index.astype(np.int16), kind="stable")  # short numbers sort in linear time
    found, sums, _ = _ordered_sums(index[order], rows.take(order, axis=0))
    out = np.zeros((n, rows.shape[1]), dtype=np.float32)
    out[found] = sums
    return out


class Trainer:
    """Noise-contrastive estimation with steps scaled by past gradients (Adagrad)."""

    def __init__(self, model: Model, share: np.ndarray):
        self.model = Model(*(x.copy() for x in model))
        self.squares = [np.full_like(x, 1e-3) for x in model]
        self.share, self.draw = share, np.random.default_rng(2)
        self.log_noise = np.log(NOISE * share).astype(np.float32)

    def learn(self, before: np.ndarray, classes: np.ndarray) -> None:
        order = self.draw.permutation(len(classes))
        for at in range(0, len(order), BATCH):
            own = order[at:at + BATCH]
            self._step(before[:, own], classes[own])

    def _step(self, before: np.ndarray, classes: np.ndarray) -> None:
        m = self.model
        q, noise = m.predict(before), self.draw.choice(CLASSES, NOISE, p=self.share)
        true, false, odds = m.target.take(classes, axis=0), m.target[noise], m.bias - self.log_noise
        # How far each true class is from being told from noise, and noise from a true class.
        up = _logistic(-np.einsum("nd,nd->n", q, true) - odds[classes])
        down = q @ false.T
        down += odds[noise]
        down = _logistic(down)
        dq = up[:, None] * true - down @ false
        rows = np.zeros((len(classes) + NOISE, DIMS + 2), dtype=np.float32)
        rows[:len(classes), :DIMS], rows[len(classes):, :DIMS] = up[:, None] * q, -(down.T @ q)
        rows[:len(classes), DIMS], rows[len(classes):, DIMS] = up, -down.sum(axis=0)
        both = _sum_rows(np.concatenate([classes, noise]), rows, CLASSES)
        slopes = [_sum_rows(before[k], dq, CLASSES + 1) for k in (0, 1)]
        context = slopes[0] * m.position[0] + slopes[1] * m.position[1]
        position = np.stack([(x * m.context).sum(axis=0) for x in slopes])
        for value, square, slope in zip(m, self.squares, (context, position, both[:, :DIMS], both[:, DIMS]), strict=True):
            slope = slope / len(classes)
            square += slope * slope
            value += RATE * slope / np.sqrt(square)


class Tree(NamedTuple):
    """Huffman trees of the words in each class, one after the other.

    A unit is a class, the start of a text, or a word with its own vector.  As a leaf, a class
    stands for all its words without one.  ``code`` holds the way to a unit's leaf, a bit for each
    node.  Codes are canonical: on every level the leaves come before the nodes, so a node's number
    is the code so far plus what ``shift`` holds for its level and class.
    """

    class_of: np.ndarray
    code: np.ndarray
    depth: np.ndarray
    shift: np.ndarray
    bias: np.ndarray

    @classmethod
    def of(cls, word_classes: np.ndarray, counts: np.ndarray, others: np.ndarray) -> Tree:
        """For words with their counts, and by class the count of its ``others``; nodes start at the words' shares."""
        class_of = np.concatenate([np.arange(CLASSES + 1), word_classes])
        weight = np.concatenate([others, [1.0], counts])
        code, depth = np.zeros((2, len(class_of)), dtype=np.int64)
        shift, nodes = np.zeros((MAX_DEPTH, CLASSES + 1), dtype=np.int64), 0
        order, size = np.argsort(class_of, kind="stable"), np.bincount(class_of, minlength=CLASSES + 1)
        first = np.cumsum(size) - size
        for c in np.flatnonzero(size > 1):
            own = order[first[c]:first[c] + size[c]]
            bits = code_lengths(weight[own], MAX_DEPTH)
            by_length = np.argsort(bits, kind="stable")
            own, bits = own[by_length], bits[by_length]
            span = 1 << bits[-1] - bits
            code[own], depth[own] = np.cumsum(span) - span >> bits[-1] - bits, bits
            leaves, lowest = np.bincount(bits), 0
            for level in range(bits[-1]):
                shift[level, c] = nodes - lowest
                nodes += (1 << level) - lowest
                lowest = 2 * lowest + leaves[level + 1]
        tree = cls(class_of, code, depth, shift, np.zeros(nodes, dtype=np.float32))
        left_weight, all_weight = np.zeros((2, nodes))
        for own, node, left in tree.levels(np.arange(len(class_of))):
            left_weight += np.bincount(node, weight[own] * left, nodes)
            all_weight += np.bincount(node, weight[own], nodes)
        tree.bias[:] = np.log(left_weight / (all_weight - left_weight))
        return tree

    def places(self) -> np.ndarray:
        """The place of each unit in an order in which, on every level, those below one node stand together."""
        place = np.empty(len(self.code), dtype=np.int64)
        place[np.lexsort((self.code << MAX_DEPTH - self.depth, self.class_of))] = np.arange(len(place))
        return place

    def levels(self, units: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """From the roots down: which ``units`` have a node there, the node, and whether the way goes left."""
        own, code, below, classes = np.arange(len(units)), self.code[units], self.depth[units], self.class_of[units]
        for level in range(int(below.max(initial=0))):
            deeper = np.flatnonzero(below)
            own, code, below, classes = (x.take(deeper) for x in (own, code, below - 1, classes))
            way = code >> below
            yield own, self.shift[level].take(classes) + (way >> 1), way & 1 == 0


class WordModel(NamedTuple):
    """Vectors of the units one and two places back, one below the other, and of nodes.

    After the dimensions comes a bias, then a zero that makes the number of columns even.
    """

    context: np.ndarray
    node: np.ndarray

    @classmethod
    def unigram(cls, tree: Tree) -> WordModel:
        draw = np.random.default_rng(3)
        context = np.zeros((2 * len(tree.code), WIDTH), dtype=np.float32)
        context[:, :DIMS + 1] = draw.normal(0, 0.1, (len(context), DIMS + 1))
        context[:, DIMS] = 0.5  # with both places, the bias counts once
        node = np.zeros((len(tree.bias), WIDTH), dtype=np.float32)
        node[:, DIMS] = tree.bias
        return cls(context, node)

    def predict(self, before: np.ndarray) -> np.ndarray:
        return self.context.take(before[0], axis=0) + self.context.take(before[1] + len(self.context) // 2, axis=0)

    def log_probabilities(self, tree: Tree, before: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Natural logarithms of ``units``, each given its class."""
        logs = np.zeros(len(units))
        inner = np.flatnonzero(tree.depth[units])
        inner = inner[np.argsort(units[inner])]  # vectors that are used together are read together
        for a in range(0, len(inner), BATCH):
            own = inner[a:a + BATCH]
            q = self.predict(before[:, own])
            for at, node, left in tree.levels(units[own]):
                z = np.einsum("nd,nd->n", q.take(at, axis=0), self.node.take(node, axis=0))
                logs[own[at]] -= np.logaddexp(0, np.where(left, -z, z))
        return logs

    def log_probability(self, tree: Tree, before: np.ndarray, units: np.ndarray) -> float:
        """Natural logarithm of all ``units``, each given its class."""
        return float(self.log_probabilities(tree, before, units).sum())


class WordTrainer:
    """Logistic regression at the nodes, with steps scaled by past gradients; only rows in use are touched."""

    def __init__(self, model: WordModel, tree: Tree):
        self.model, self.tree, self.place = WordModel(*(x.copy() for x in model)), tree, tree.places()
        self.squares = [np.ones_like(x) for x in model]
        self.uses = [np.zeros(len(x), dtype=np.float32) for x in model]
        self.draw = np.random.default_rng(4)

    def learn(self, before: np.ndarray, units: np.ndarray) -> None:
        order = self.draw.permutation(np.flatnonzero(self.tree.depth[units]))
        for a in range(0, len(order), BATCH):
            own = order[a:a + BATCH]
            own = own[np.argsort(self.place[units[own]])]
            self._step(before[:, own], units[own])

    def _step(self, before: np.ndarray, units: np.ndarray) -> None:
        q = self.model.predict(before)
        slope = np.zeros_like(q)
        for at, node, left in self.tree.levels(units):
            asked, vectors = q.take(at, axis=0), self.model.node.take(node, axis=0)
            miss = (left - _logistic(np.einsum("nd,nd->n", asked, vectors)))[:, None]
            asked *= miss
            vectors *= miss
            self._move(1, node, asked)
            vectors += slope.take(at, axis=0)
            slope[at] = vectors
        slope[:, DIMS:] = 0
        for index in (before[0], before[1] + len(self.model.context) // 2):
            order = np.argsort(index)
            self._move(0, index[order], slope.take(order, axis=0))

    def _move(self, part: int, index: np.ndarray, slopes: np.ndarray) -> None:
        rows, slope, uses = _ordered_sums(index, slopes)
        square = self.squares[part].take(rows, axis=0)
        square += slope * slope
        self.squares[part][rows] = square
        slope *= WORD_RATE
        slope /= np.sqrt(square, out=square)
        slope += self.model[part].take(rows, axis=0)
        self.model[part][rows] = slope
        self.uses[part][rows] += uses


def contexts(units: np.ndarray) -> np.ndarray:
    """The two units before each of the ``units`` of whole texts."""
    line = np.concatenate([[START, START], np.where(units == END, START, units)])
    before = np.stack([line[1:-1], line[:-2]])
    before[1, before[0] == START] = START
    return before


def _look_up(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value would stand in an ascending table, and whether it does."""
    if not len(table):
        return np.zeros(len(values), dtype=np.int64), np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


class Frequent(NamedTuple):
    """Values of the most frequent words in ascending order, their counts, and whether each has a
    unit of its own; then the values of these, in ascending order, and their units."""

    values: np.ndarray
    counts: np.ndarray
    is_unit: np.ndarray
    unit_values: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, counts: np.ndarray, n_units: int) -> Frequent:
        """``words`` by falling count: the first ones become classes, the next ones leaves of their class."""
        order, own = np.argsort(words), np.argsort(words[:n_units])
        return cls(words[order], counts[order], order < n_units, words[own],
                   np.where(own < OWN_CLASS, own, own - OWN_CLASS + CLASSES + 1))

    def units_of(self, values: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at, found = _look_up(self.unit_values, values)
        return np.where(found, self.units[at], endings) if len(self.units) else endings


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def emit(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        values, ends = (np.concatenate(x) for x in zip(*parts, strict=True))
        values, first, n = np.unique(values, return_index=True, return_counts=True)
        return pa.record_batch([pa.array(values), pa.array(ends[first]), pa.array(n)], names=["word", "ending", "n"])

    parts, size = [], 0
    for batch in batches:
        for _, values, endings in token_runs(batch["text"]):
            words = endings != END
            parts.append((values[words], endings[words]))
            size += len(parts[-1][0])
            if size >= 3 * SLICE_WORDS:
                yield emit(parts)
                parts, size = [], 0
    if parts:
        yield emit(parts)


def score(documents: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all ``documents`` (``doc_id, text``) under a model learnt from those not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` per row; both
    scores are log10 probabilities of the whole text and its end, ``base_score`` under smoothed word
    frequencies alone.  A null text is empty: one token, its end.
    """
    spark = documents.sparkSession
    docs = documents.select("doc_id", held_out.alias("held_out"), "text")
    training = docs.where(~F.col("held_out")).select("text")
    counts = training.mapInArrow(_count_words, "word long, ending long, n long")
    counts = stored(counts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    texts = training.count()

    top = counts.orderBy(F.desc("n"), "word").limit(SHARED_WORDS).toArrow()
    word, n = top["word"].to_numpy(), top["n"].to_numpy()
    by_ending = {r["ending"]: (r["n"], r["v"]) for r in counts.groupBy("ending").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()}
    total = np.zeros(CLASSES)
    kinds = np.zeros(CLASSES)
    for ending, (words_, distinct) in by_ending.items():
        total[ending], kinds[ending] = words_, distinct
    tokens, vocabulary = total.sum() + texts, kinds.sum() + (texts > 0)
    own, units = min(len(word), OWN_CLASS), min(len(word), OWN_CLASS + int(VOCABULARY_GROWTH * total.sum() ** 0.5))
    ending_of = top["ending"].to_numpy()[:units]
    np.subtract.at(total, ending_of[:own], n[:own])
    np.subtract.at(kinds, ending_of, 1)
    total[:own], total[END] = n[:own], texts
    share = (total + 1) / (total + 1).sum()
    others = total.copy()
    np.subtract.at(others, ending_of[own:], n[own:units])
    # What the count of a word without a unit is divided by: one unseen word counts once in every class of endings.
    others = np.where(np.arange(CLASSES) > END, others + kinds + 1, 1.0)
    log_others = np.append(np.log10(others), np.zeros(1 + units - own))
    frequent, tree = Frequent.of(word, n, units), Tree.of(ending_of[own:], n[own:units], others)
    shared = spark.sparkContext.broadcast((frequent, share, tree))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, share, tree = shared.value
        start = WordModel.unigram(tree)
        trainer, words, parts, size, seen = Trainer(Model.unigram(share), share), WordTrainer(start, tree), [], 0, 0

        def learn() -> None:
            now = np.concatenate(parts)
            before = contexts(now)
            trainer.learn(tree.class_of[before], tree.class_of[now])
            words.learn(before, now)

        for batch in batches:
            for _, values, endings in token_runs(batch["text"]):
                parts.append(frequent.units_of(values, endings))
                size += len(parts[-1])
                if size >= SLICE_WORDS:
                    learn()
                    parts, size, seen = [], 0, seen + size
        if parts:
            learn()
            seen += size
        if seen:
            flat = np.concatenate([x.ravel() for x in trainer.model])[:, None]
            moved = [(flat, np.full(len(flat), seen, dtype=np.float32))]
            moved += [(new - old, uses) for new, old, uses in zip(words.model, start, words.uses, strict=True)]
            for part, (values, uses) in enumerate(moved):
                rows = BLOCK_ROWS * WIDTH if part == 0 else BLOCK_ROWS
                for a in range(0, len(values), rows):
                    if uses[a:a + rows].any():
                        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([a], pa.int64()),
                                               pa.array([values[a:a + rows].tobytes()]),
                                               pa.array([uses[a:a + rows].tobytes()])], names=["part", "at", "value", "uses"])

    def average(table: pa.Table) -> pa.Table:
        total = uses = 0.0
        for value, use in zip(table["value"], table["uses"], strict=True):
            use = np.frombuffer(use.as_buffer(), np.float32).astype(np.float64)[:, None]
            total = total + np.frombuffer(value.as_buffer(), np.float32).reshape(len(use), -1) * use
            uses = uses + use
        mean = (total / np.maximum(uses, 1)).astype(np.float32)
        return table.select(["part", "at"]).slice(0, 1).append_column("value", pa.array([mean.tobytes()]))

    averages = training.mapInArrow(train, "part int, at long, value binary, uses binary").groupBy("part", "at").applyInArrow(
        average, "part int, at long, value binary").toArrow()
    model, word_model = Model.unigram(share), WordModel.unigram(tree)
    flat = np.concatenate([x.ravel() for x in model])
    for part, at, value in zip(*(averages[c].to_pylist() for c in ("part", "at", "value")), strict=True):
        mean = np.frombuffer(value, np.float32)
        if part == 0:
            flat[at:at + len(mean)] = mean
        else:
            mean = mean.reshape(-1, WIDTH)
            word_model[part - 1][at:at + len(mean)] += mean
    cuts = np.cumsum([x.size for x in model])[:-1]
    model = Model(*(v.reshape(x.shape) for v, x in zip(np.split(flat, cuts), model, strict=True)))
    trained = spark.sparkContext.broadcast((model.tables(), word_model))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (frequent, _, tree), (tables, word_model) = shared.value, trained.value
        for batch in batches:
            done = 0
            for texts, values, endings in token_runs(batch["text"]):
                units = frequent.units_of(values, endings)
                before, ends = contexts(units), np.flatnonzero(units == END)
                n_tokens = np.diff(ends, prepend=-1)
                class_logs = tables.log_probabilities(tree.class_of[before], tree.class_of[units])
                model_logs = (class_logs + word_model.log_probabilities(tree, before, units)) / np.log(10)
                distinct, word = np.unique(values, return_inverse=True)
                at, known = _look_up(frequent.values, distinct)
                logs, unit_logs = np.zeros((2, len(distinct)))
                logs[known] = np.log10(frequent.counts[at[known]] + 1.0)
                unit_logs[known] = logs[known] * frequent.is_unit[at[known]]
                known, rare = known[word], ~known[word] & (units != END)
                sums = [np.add.reduceat(x, ends - n_tokens + 1) for x in (
                    known.astype(np.int64), logs[word], model_logs - log_others[units] + (logs - unit_logs)[word],
                    rare.astype(np.int64))]
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sums.pop())).astype(np.int32), values[rare])
                yield pa.record_batch([batch["doc_id"].slice(done, texts), batch["held_out"].slice(done, texts),
                                       *(pa.array(x) for x in (n_tokens, *sums)), lists], names=names)
                done += texts

    names = ["doc_id", "held_out", "n_tokens", "n_frequent", "logs", "class_score", "rare"]
    judged = docs.mapInArrow(judge, "doc_id long, held_out boolean, n_tokens long, n_frequent long, logs double, "
                                    "class_score double, rare array<long>")
    judged = stored(judged.withColumn("row", F.monotonically_increasing_id()), "class-scores")
    # Words seen in training but not among the frequent ones; words never seen add log10(1).
    rest = counts.where(F.col("n") <= (int(n.min()) if len(n) else 0)) if len(n) == SHARED_WORDS else counts.limit(0)
    rare = (judged.select("row", F.explode("rare").alias("word")).join(rest, "word").groupBy("row")
            .agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"), F.count(F.lit(1)).alias("n_rare")))
    logs = F.coalesce("rare_logs", F.lit(0.0))
    ends = float(np.log10(texts + 1))
    return judged.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + F.lit(int(texts > 0))).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("logs") + logs + F.lit(ends) - F.col("n_tokens") * F.lit(float(np.log10(tokens + vocabulary + 1)))
         ).alias("base_score"),
        (F.col("class_score") + logs).alias("score"))
