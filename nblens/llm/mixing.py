"""Mixing sources to target weights.

Each source gets a budget of words.  A budget above the source's size first takes the whole
source as often as it fits (complete epochs); what is left of it is filled by weighted sampling
without replacement after Efraimidis and Spirakis: a document of quality weight w has the key
-ln(u) / w with u drawn uniformly by hashing the document, and documents are taken in the order
of their keys until the budget is full.  The last one is taken in part, so that a source meets
its budget to the word.

A source is never sorted as a whole.  Keys fall into fixed ranges, whose sizes are summed first;
only the one range in which the budget ends is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nblens.sources.store import stored

WORD = r"[^\x20\x09-\x0D]+"
KEY_RANGES = 4096
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def readable_quality(text: Column, words: Column) -> Column:
    """1 for texts whose mean word length is that of running prose, else a quarter."""
    mean = F.length(text) / F.greatest(words, F.lit(1))
    return F.when(mean.between(4, 12), F.lit(1.0)).otherwise(F.lit(0.25))


def draws(documents: DataFrame, quality: Column | None = None) -> DataFrame:
    """``documents`` as the column ``doc``, with the size, sampling key and key range of each.

    The key depends on ``doc_id`` and ``text`` alone, so that reruns draw the same documents.
    """
    rows = documents.select(F.struct("*").alias("doc"), word_count(F.col("text")).alias("size"),
                            F.xxhash64("doc_id", "text").alias("tie"),
                            *([] if quality is None else [quality.cast("double").alias("quality")]))
    weight = readable_quality(F.col("doc.text"), F.col("size")) if quality is None else F.col("quality")
    weight = F.greatest(F.coalesce(weight, F.lit(1e-3)), F.lit(1e-3))
    uniform = (F.shiftrightunsigned("tie", 12).cast("double") + 0.5) / F.lit(float(1 << 52))
    rows = rows.select("doc", F.col("doc.source").alias("source"), "size", "tie",
                       (-F.log(uniform) / weight).alias("key"))
    return rows.withColumn("key_range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES).cast("int"))


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0,
                   weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``, one row per source.

    Sources in code point order, null last, take the ``weights`` in turn and share ``share``
    times the sum of all sizes.  No target exceeds ``most`` times its source's size: the excess
    goes to the other sources by weight.  That is min(most * size, level * weight) with one level
    for all, found from running sums over the sources in the order in which they reach their caps.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    rows = rows.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    in_order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.sum("cap").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    rows = rows.withColumn("level", (total - F.coalesce(full, F.lit(0.0))) / open_weight)
    # The level is that of the first source which does not reach its cap.
    below = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))
    level = F.min(below).over(everything)["level"]
    return rows.select("source", "source_size", F.least(
        "cap", F.coalesce(level * F.col("weight"), F.col("cap"))).alias("target"))


def source_budgets(drawn: DataFrame, **mix: object) -> DataFrame:
    """One row per source: target, complete epochs, and where in key order the rest of the budget ends.

    ``drawn`` holds ``source, size, tie, key, key_range``, read twice, so it should be stored.
    """
    ranges = drawn.groupBy("source", "key_range").agg(F.sum("size").alias("words"))
    budgets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), **mix)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(F.lit(0))
    budgets = budgets.withColumn("epochs", epochs.cast("long"))
    budgets = budgets.withColumn("rest", F.round("target").cast("long") - F.col("epochs") * F.col("source_size"))

    before = F.sum("words").over(Window.partitionBy("source").orderBy("key_range")) - F.col("words")
    cut = (ranges.withColumn("before", before).alias("r")
           .join(budgets.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of")))
           .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
           .select("of", F.col("key_range").alias("cut_range"), (F.col("rest") - F.col("before")).alias("left")))
    # Rows that repeat a document have its key too, and share what is left of the budget.
    edge = (drawn.join(cut, F.col("source").eqNullSafe(F.col("of")) & (F.col("key_range") == F.col("cut_range")))
            .groupBy("of", "left", "key", "tie").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows")))
    before = F.sum("words").over(Window.partitionBy("of").orderBy("key", "tie")) - F.col("words")
    edge = (edge.withColumn("before", before)
            .where((F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("words")))
            .select("of", F.col("key").alias("cut_key"), F.col("tie").alias("cut_tie"),
                    F.floor((F.col("left") - F.col("before")) / F.col("rows")).alias("part")))
    return (budgets.join(edge, F.col("source").eqNullSafe(F.col("of")), "left")
            .select(F.col("source").alias("of"), "source_size", "target", "epochs", "cut_key", "cut_tie", "part"))


def apply_budgets(drawn: DataFrame, budgets: DataFrame) -> DataFrame:
    """Add to each document how often it is taken whole (``copies``) and the words of a last, partial copy (``part``)."""
    here, cut = F.struct("key", "tie"), F.struct(F.col("cut_key").alias("key"), F.col("cut_tie").alias("tie"))
    ended = F.col("cut_key").isNotNull()
    return (drawn.join(budgets, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", F.col("epochs") + F.when(ended & (here < cut), 1).otherwise(0))
            .withColumn("part", F.when(ended & (here == cut), F.col("part")).otherwise(F.lit(0)).cast("long")))


def mix_counts(documents: DataFrame, quality: Column | None = None, **mix: object) -> DataFrame:
    """How many words of each document the mix takes, without the texts.

    Returns ``doc_id, size, source_size, target, taken, copies, part``, one row per input row.
    A null text has size 0 and is never missed; documents of size 0 count as taken whole.
    """
    drawn = stored(draws(documents, quality).select("doc.doc_id", "source", "size", "tie", "key", "key_range"), "draws")
    return apply_budgets(drawn, stored(source_budgets(drawn, **mix), "budgets")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size") + F.col("part")).alias("taken"), "copies", "part")


def mix_documents(documents: DataFrame, quality: Column | None = None, **mix: object) -> DataFrame:
    """The mix itself: the columns of ``documents``, each row as often as it is taken.

    A document taken in part keeps its first words with the spaces between them; rows not taken
    are left out.  An ``n_chars`` column follows the text.
    """
    drawn = draws(documents, quality)
    budgets = stored(source_budgets(stored(drawn.drop("doc"), "draws"), **mix), "budgets")
    rows = apply_budgets(drawn, budgets)
    # Pieces that each end before a word; a leading space makes the first of them wordless.
    pieces = F.split("doc.text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    led = F.when(F.col("doc.text").rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    head = F.array_join(F.slice(pieces, F.lit(1), (F.col("part") + led).cast("int")), "")
    whole = F.array_repeat(F.lit(-1).cast("long"), F.col("copies").cast("int"))
    takes = F.when(F.col("part") > 0, F.concat(whole, F.array("part"))).otherwise(whole)
    rows = rows.withColumn("take", F.explode(takes))
    text = F.when(F.col("take") < 0, F.col("doc.text")).otherwise(head)
    new = {"text": text} | ({"n_chars": F.length(text).cast(documents.schema["n_chars"].dataType)}
                            if "n_chars" in documents.columns else {})
    return rows.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in documents.columns))
