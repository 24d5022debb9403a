"""Quality rules: a table of thresholds compiled into one projection.

All counts are column expressions over the whole text, so a table is judged in a single scan
without user functions or shuffles.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words of the languages that the stop-word rule can judge.
STOP_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "for", "with", "was"),
    "fr": ("de", "la", "le", "les", "des", "et", "en", "un", "une", "que"),
    "de": ("der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht"),
    "es": ("el", "los", "las", "del", "por", "con", "para", "una", "y", "no"),
}


class Rule(NamedTuple):
    """A document fails when ``measure`` lies outside ``low`` to ``high``; None leaves a side open.

    A measure that is null, since it says nothing about the text, fails no document.
    """

    measure: str
    low: float | None
    high: float | None


# Texts of fewer than 50 words or with most words in repeated passages carry little to learn
# from; the other bounds are far outside what prose reaches.
BASE_RULES = (Rule("n_words", 50, None), Rule("repeated_share", None, 0.5))
TEXT_RULES = (
    Rule("mean_word_length", 2.5, 15),
    Rule("symbols_per_word", None, 0.5),
    Rule("stop_word_share", 0.02, None),
    Rule("duplicate_line_share", None, 0.5),
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    inner = F.btrim(text, F.lit(SPACES))
    return F.when(inner != "", F.split(inner, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def repeated_words(words: Column, window: int = 3) -> Column:
    """Words that lie in a window of ``window`` words found at least twice in the array ``words``.

    ``words`` should be bound.  Sorting plain longs, each the low bits of a window's hash above
    its position, leaves few windows to compare by their whole hashes.
    """
    last = F.size(words) - window
    place_bits = 24

    def key(at: Column) -> Column:
        return F.xxhash64(*(F.get(words, at + k) for k in range(window)))

    def with_twin(keys: Column, part: Callable[[Column], Column]) -> Column:
        return bind(F.sort_array(keys), lambda s: F.filter(
            s, lambda x, i: (part(x) == part(F.get(s, i - 1))) | (part(x) == part(F.get(s, i + 1)))))

    places = F.sequence(F.lit(0), last)
    short = with_twin(F.transform(places, lambda at: F.shiftleft(key(at), place_bits).bitwiseOR(at.cast("long"))),
                      lambda x: F.shiftright(x, place_bits))
    likely = F.transform(short, lambda x: x.bitwiseAND(F.lit((1 << place_bits) - 1)).cast("int"))
    likely = F.when(last < (1 << place_bits), likely).otherwise(places)
    twice = with_twin(F.transform(likely, lambda at: F.struct(key(at).alias("key"), at.alias("at"))),
                      lambda x: x["key"])
    # Each window adds its words up to where the next one starts.
    covered = bind(F.sort_array(F.transform(twice, lambda x: x["at"])), lambda s: F.aggregate(
        F.transform(s, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(s, i + 1) - at, F.lit(window)))),
        F.lit(0), lambda total, n: total + n))
    return F.when(last >= 1, covered).otherwise(F.lit(0))


def text_counts(text: Column) -> Column:
    """Counts of one text as a struct of longs; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    stop_words = sorted({form for own in STOP_WORDS.values() for w in own for form in (w, w.capitalize())})

    def count(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]")),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
            "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
            "n_repeat_words": repeated_words(words),
            "n_lines": F.size(lines),
            "n_stop_words": F.size(F.filter(words, lambda w: w.isin(*stop_words))),
        }
        return F.struct(*(n.cast("long").alias(name) for name, n in counts.items()))

    return bind(words_of(text), count)


def _fails(rules: tuple[Rule, ...], measures: dict[str, Column]) -> Column:
    outside = F.lit(False)
    for rule in rules:
        value = measures[rule.measure]
        if rule.low is not None:
            outside = outside | F.coalesce(value < rule.low, F.lit(False))
        if rule.high is not None:
            outside = outside | F.coalesce(value > rule.high, F.lit(False))
    return outside


def judge(documents: DataFrame, base: tuple[Rule, ...] = BASE_RULES,
          rules: tuple[Rule, ...] = TEXT_RULES) -> DataFrame:
    """Counts and verdict per document: the input row as ``doc``, the counts, ``base_failed`` and ``kept``.

    ``documents`` has ``text`` and ``lang``, a language code such as ``en`` or ``en-GB``.  Stop words count
    only against texts of a language in ``STOP_WORDS``; texts of other or unknown languages go by the
    other rules.  Every row gets a verdict; null and empty texts have no words and fail.
    """
    # Emitted by a generator, so that the counts are computed once and not again in each rule.
    rows = documents.select(F.struct("*").alias("doc"), F.explode(F.array(text_counts(F.col("text")))).alias("n"))
    rows = rows.select("doc", "n.*")
    words, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "n_lines"))
    language = F.lower(F.substring_index(F.col("doc.lang"), "-", 1))
    measures = {
        "n_words": F.col("n_words"),
        "repeated_share": F.col("n_repeat_words") / words,
        "mean_word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.when(language.isin(*STOP_WORDS), F.col("n_stop_words") / words),
        "duplicate_line_share": F.col("n_dup_lines") / lines,
    }
    return (rows.withColumn("base_failed", _fails(base, measures))
            .withColumn("kept", ~F.col("base_failed") & ~_fails(rules, measures)))


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass all rules, unchanged."""
    return judge(documents).where("kept").select("doc.*")
