"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in expression over the whole text, so the rules run
inside the scan's stage: no shuffle, no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.llm.text import WORD, let, words

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "on", "with", "as", "was", "be", "by", "this", "are",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "qui", "est", "dans", "pour",
    "der", "die", "das", "und", "den", "dem", "von", "zu", "mit", "ist", "nicht", "ein", "eine",
    "el", "los", "las", "y", "en", "por", "con", "para", "se", "del", "al",
]

# Everything but the characters # * $ % & | < >, which mark up, quote and tabulate rather than say something.
NO_SYMBOLS = "[^#*$%&|<>]+"


@dataclass(frozen=True)
class Rule:
    """A text passes when ``low <= measure <= high``; an open side is None."""

    measure: str
    low: float | None = None
    high: float | None = None


# Prose of any of the four languages passes with a wide margin; tables,
# symbol noise and word lists do not.
RULES = (
    Rule("chars_per_word", low=2.0, high=15.0),
    Rule("symbols_per_word", high=0.1),
    Rule("stop_word_ratio", low=0.05),
    Rule("duplicate_line_ratio", high=0.5),
)


def repeated_window_words(tokens: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the text.

    Each window becomes one long, its fingerprint above its position, so one
    primitive sort brings equal windows together. Covered words are then
    counted from the sorted positions; overlapping windows count a word once.
    """
    n = (F.size(tokens) - 2).cast("long")
    three = F.lit(3).cast("long")

    def covered(keys: Column) -> Column:
        # Keys of equal windows differ by less than n. Few others do, so the exact test runs on few.
        near = F.filter(keys, lambda x, k: (x - F.get(keys, k - 1) < n) | (F.get(keys, k + 1) - x < n))
        group = lambda x: F.call_function("div", x, n)
        return let(near, lambda close: let(
            F.sort_array(F.transform(F.filter(close, lambda x, k: 
                F.coalesce(group(x) == group(F.get(close, k - 1)), F.lit(False))
                | F.coalesce(group(x) == group(F.get(close, k + 1)), F.lit(False))),
                lambda x: x % n)),
            lambda starts: F.aggregate(
                F.transform(starts, lambda x, k: F.least(three, F.coalesce(F.get(starts, k + 1) - x, three))),
                F.lit(0).cast("long"), lambda total, x: total + x)))

    def counted(windows: Column) -> Column:
        room = F.call_function("div", F.lit(2 ** 62), n)
        keys = let(room, lambda r: F.sort_array(F.transform(windows, lambda x, i: F.pmod(x, r) * n + i)))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(let(keys, covered))

    windows = F.transform(F.sequence(F.lit(0), F.size(tokens) - 3),
                          lambda i: F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)))
    return F.when(n >= 2, let(windows, counted)).otherwise(F.lit(0).cast("long"))


def quality(text: Column, rules: tuple[Rule, ...] = RULES, min_words: int = 50) -> Column:
    """A struct of the measures of ``text`` and the verdict ``kept``.

    ``base_failed`` holds for texts of fewer than ``min_words`` words and for
    those where repeated windows cover more than half of the words. Null and
    empty texts have zero words and fail. The result depends on the text
    alone, so repeated rows get the same verdict.
    """
    text = F.coalesce(text, F.lit(""))

    def measured(tokens: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        return let(F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, NO_SYMBOLS, "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("copies"))).alias("lines"),
            repeated_window_words(tokens).alias("n_repeat_words"),
            F.size(F.filter(tokens, lambda w: F.lower(w).isin(STOP_WORDS))).alias("stop_words"),
        ), verdict)

    def verdict(m: Column) -> Column:
        n = F.greatest(m["n_words"], F.lit(1))
        measures = {
            "chars_per_word": m["word_chars"] / n,
            "symbols_per_word": m["n_symbols"] / n,
            "stop_word_ratio": m["stop_words"] / n,
            "duplicate_line_ratio": m["lines"]["copies"] / F.greatest(m["lines"]["all"], F.lit(1)),
        }
        base_failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
        kept = ~base_failed
        for rule in rules:
            if rule.low is not None:
                kept &= measures[rule.measure] >= rule.low
            if rule.high is not None:
                kept &= measures[rule.measure] <= rule.high
        return F.struct(
            m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
            m["lines"]["copies"].cast("long").alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
            base_failed.alias("base_failed"), kept.alias("kept"),
            *[measures[name].alias(name) for name in measures])

    return let(words(text), measured)
