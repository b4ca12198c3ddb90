"""Heuristic quality rules: a table of thresholds compiled into one native projection.

There is no shuffle and no user function, so the cost is one pass over the texts at any scale.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortmart.llm.rows import evaluate_once, with_fields

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
BULLET_LINE = r"^\s*[-*•‣◦]"
ELLIPSIS_LINE = r"(\.\.\.|…)\s*\z"
WINDOW_WORDS = 5

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = (
    *"the be to of and that have with a in is it for was on as".split(),
    *"der die und den von zu das mit sich des auf für ist im nicht".split(),
    *"de la le et les en un du une que pour est dans qui avec".split(),
    *"el y los se las del por con no su una para es al".split(),
)


@dataclass(frozen=True)
class Threshold:
    """A text passes if `low <= measure / per <= high`, or if it has fewer than `from_words` words.

    `measure` and `per` name fields of `measures`; without `per` the bounds apply to the count.
    Both sides are multiplied out in integers, so a ratio exactly on a bound passes, as does 0 / 0.
    """

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    from_words: int = 0

    def is_broken(self, counts: Column) -> Column:
        def excess(bound: float) -> Column:
            ratio = Fraction(str(bound))
            per = counts[self.per] if self.per else 1
            return counts[self.measure] * ratio.denominator - per * ratio.numerator

        too_low = lit(False) if self.low is None else excess(self.low) < 0
        too_high = lit(False) if self.high is None else excess(self.high) > 0
        return (counts["n_words"] >= self.from_words) & (too_low | too_high)


BASE_THRESHOLDS = (
    Threshold("word_count", "n_words", low=10),
    Threshold("repeated_phrases", "n_repeat_words", per="n_words", high=0.2),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("word_length", "word_chars", per="n_words", low=2.5, high=12),
    Threshold("symbols", "n_symbols", per="n_words", high=0.1),
    Threshold("capitals", "n_capitals", per="word_chars", high=0.4),
    Threshold("stop_words", "n_stop_words", per="n_words", low=0.02, from_words=50),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", high=0.35),
    Threshold("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9, from_words=50),
    Threshold(
        "ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3, from_words=50
    ),
)


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Iterable[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add the fields of `measures`, the names of the `failed_rules` in table order, and `kept`.

    Every row is judged alone on its whole text, so repeated rows get the same verdict and an empty
    table stays empty. A null text counts as empty: all its measures are 0. Other columns pass
    through, nulls included, unless a result has their name and replaces them.

    Args:
        stop_words: In lower case. They also count with a leading capital. A long text in a
            language that they do not cover fails the default `stop_words` rule.
    """

    def verdict(counts: Column) -> Column:
        names = [when(rule.is_broken(counts), lit(rule.name)) for rule in thresholds]
        failed = array_compact(array(*names).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    return with_fields(
        docs, evaluate_once(compute_text_metrics(col(text_col), stop_words), verdict)
    )


def compute_text_metrics(
    text: Column, stop_words: Iterable[str] = STOP_WORDS
) -> Column:
    """A struct of counts over a text. Words lie between ASCII white space; a line needs a word.

    `n_dup_lines` counts lines equal to an earlier one. `n_repeat_words` counts the words inside any
    five-word window that the text holds twice or more, its first occurrence included.
    """
    text = coalesce(text, lit(""))
    spellings = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def count(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": regexp_count(text, lit("[A-Z]")),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE))
            ),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    all_words = regexp_extract_all(text, lit(WORD), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return evaluate_once(
        all_words,
        lambda words: evaluate_once(all_lines, lambda lines: count(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorts the windows so that equal ones are neighbours, unless all their hashes differ."""
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)

    def window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def entry(hashed: Column, start: Column) -> Column:
        phrase = concat_ws(" ", *window(start))
        return struct(
            hashed.alias("hash"), phrase.alias("phrase"), start.alias("start")
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(this: Column, place: Column) -> Column:
            before, after = (get(ordered, place + step)["phrase"] for step in (-1, 1))
            return (this["phrase"] == before) | (this["phrase"] == after)

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(found: Column) -> Column:
        def new_words(start: Column, place: Column) -> Column:
            return least(start - get(found, place - 1), lit(WINDOW_WORDS))

        return aggregate(
            transform(found, new_words), lit(0), lambda total, n: total + n
        )

    def count(hashes: Column) -> Column:
        exact = evaluate_once(
            evaluate_once(sort_array(transform(hashes, entry)), repeated_starts),
            covered,
        )
        return when(size(array_distinct(hashes)) < size(hashes), exact).otherwise(0)

    window_hashes = transform(starts, lambda start: xxhash64(*window(start)))
    return when(
        size(words) > WINDOW_WORDS, evaluate_once(window_hashes, count)
    ).otherwise(0)
