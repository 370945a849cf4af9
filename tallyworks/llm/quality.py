"""Line-level quality filtering: remove non-prose lines, then assess documents by the amount removed.

Everything is computed per row with built-in Spark functions, so no shuffle is needed.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_union,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyworks.functions.columns import first_match, alias_columns
from tallyworks.llm.columns import (
    WORD_PATTERN,
    count_matches,
    with_columns_evaluated_once,
    split_lines,
    empty_if_null,
    pack_row,
    unpack_row,
    split_words,
)

RULES = ("boilerplate", "navigation", "punctuation")
REPEAT_WINDOW = 3

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_MENU_SEPARATOR_PATTERN = r" [|>»›·•/] "
# Terminal punctuation followed by whitespace or end of line, or from a script that needs neither.
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？।؟]"""


@dataclass(frozen=True)
class QualityRules:
    """Rules and thresholds for removing lines and rejecting documents.

    A line is *boilerplate* if it has at most ``max_boilerplate_words`` and contains one of the
    ``boilerplate_phrases``. It is *navigation* if it is one of the ``navigation_labels``, or if two
    or more menu separators make up at least ``min_separator_share`` of its words. It fails the
    *punctuation* rule if it has no sentence ending, or if it exceeds ``max_marks_per_word`` ASCII
    punctuation marks per word, not counting the first two. Phrases and labels are case-insensitive.
    """

    boilerplate_phrases: tuple[str, ...] = (
        "all rights reserved",
        "cookie policy",
        "enable javascript",
        "licensed under",
        "lorem ipsum",
        "privacy policy",
        "released under the",
        "subscribe to our",
        "terms of service",
        "terms of use",
        "use cookies",
        "uses cookies",
    )
    max_boilerplate_words: int = 30
    navigation_labels: tuple[str, ...] = (
        "back to top",
        "click here",
        "home",
        "log in",
        "menu",
        "next",
        "previous",
        "read more",
        "share this",
        "sign in",
        "skip to content",
    )
    min_separator_share: float = 0.2
    max_marks_per_word: float = 1.0
    min_words: int = 50
    max_repeat_share: float = 0.5
    max_lost_share: float = 0.3


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return every row with failing lines removed from ``text`` and quality metrics added.

    Metrics describe the input text: ``n_words``; ``word_chars``, the code points in those words;
    ``n_symbols``; ``n_dup_lines``, non-blank lines that duplicate an earlier line; and
    ``n_repeat_words``, words covered by repeated trigrams. ``base_failed`` flags text that is too
    short or too repetitive. ``n_<rule>_lines`` counts lines by the first rule they fail, and
    ``lost_chars`` counts their word characters. ``kept`` is false if ``base_failed`` is true or too
    much text was removed.

    Rows are assessed independently, so duplicate rows and null ids have no effect. Blank lines are
    preserved. Null text stays null, has zero for every count and is rejected like empty text. Input
    columns are passed through unless they share a name with an output column.
    """
    text = col("row.text")
    df = with_columns_evaluated_once(
        pack_row(docs),
        lines=transform(split_lines(empty_if_null(text)), _tokenize_line),
    )
    df = with_columns_evaluated_once(
        df,
        words=flatten("lines.words"),
        judged=transform("lines", lambda line: _classify_line(line, rules)),
    ).drop("lines")
    df = _with_repeated_windows(df)

    non_blank_lines = F.filter("judged.text", lambda line: line.rlike(WORD_PATTERN))
    failed_lines = F.filter("judged", lambda line: line.fault.isNotNull())
    passed_lines = F.filter("judged", lambda line: line.fault.isNull())
    counts = {
        "n_words": size("words"),
        "word_chars": _array_sum(col("judged.chars")),
        "n_symbols": count_matches(text, _SYMBOL_PATTERN),
        "n_dup_lines": size(non_blank_lines)
        - size(array_union(non_blank_lines, array())),
        "n_repeat_words": _count_covered_words(col("repeated_windows")),
        **{
            f"n_{rule}_lines": _count_occurrences(col("judged.fault"), rule)
            for rule in RULES
        },
        "lost_chars": _array_sum(failed_lines.chars),
    }
    df = with_columns_evaluated_once(
        df,
        text=when(text.isNotNull(), array_join(passed_lines.text, "\n")),
        **{name: count.cast("long") for name, count in counts.items()},
    )
    too_short = col("n_words") < rules.min_words
    too_repetitive = col("n_repeat_words") > rules.max_repeat_share * col("n_words")
    too_much_removed = col("lost_chars") > rules.max_lost_share * col("word_chars")
    df = df.withColumn("base_failed", too_short | too_repetitive)
    df = df.withColumn("kept", ~col("base_failed") & ~too_much_removed)
    return unpack_row(df, "text", *counts, "base_failed", "kept")


def _tokenize_line(line: Column) -> Column:
    return struct(*alias_columns(text=line, words=split_words(line)))


def _classify_line(line: Column, rules: QualityRules) -> Column:
    text, n_words = line.text, size(line.words)
    has_boilerplate = text.rlike(
        rf"(?iu)\b{_build_alternation_pattern(rules.boilerplate_phrases)}\b"
    )
    is_nav_label = text.rlike(
        rf"(?iu)^\P{{L}}*{_build_alternation_pattern(rules.navigation_labels)}\P{{L}}*$"
    )
    n_separators = count_matches(text, _MENU_SEPARATOR_PATTERN)
    is_menu = n_separators >= greatest(lit(2), rules.min_separator_share * n_words)
    has_excess_punctuation = (
        count_matches(text, r"\p{Punct}") > 2 + rules.max_marks_per_word * n_words
    )
    failures = {
        "boilerplate": (n_words <= rules.max_boilerplate_words) & has_boilerplate,
        "navigation": is_nav_label | is_menu,
        "punctuation": ~text.rlike(_SENTENCE_END_PATTERN) | has_excess_punctuation,
    }
    failed_rule = when(n_words > 0, first_match(failures.items()))
    return struct(
        *alias_columns(
            text=text, chars=length(concat_ws("", line.words)), fault=failed_rule
        )
    )


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add ``repeated_windows``, the start positions of n-grams that repeat within ``words``.

    Sorting integers is much cheaper than sorting strings, so n-grams are first sorted by a key with
    the hash in the high bits and the position in the low bits. Only the few that share a hash are
    then compared as text.
    """

    def pack_ngram_key(_: Column, start: Column) -> Column:
        words = [col("words")[start + offset] for offset in range(REPEAT_WINDOW)]
        return shiftleft(xxhash64(*words), 32).bitwiseOR(start)

    def lookup_ngram(key: Column) -> Column:
        start = key.bitwiseAND(0x7FFFFFFF).cast("int")
        text = concat_ws(" ", F.slice("words", start + 1, REPEAT_WINDOW))
        return struct(*alias_columns(text=text, start=start))

    last_words = F.slice("words", REPEAT_WINDOW, size("words"))
    df = with_columns_evaluated_once(df, keys=transform(last_words, pack_ngram_key))
    df = with_columns_evaluated_once(df, by_hash=sort_array("keys")).drop("keys")
    candidates = _filter_adjacent_duplicates("by_hash", lambda key: shiftright(key, 32))
    df = with_columns_evaluated_once(
        df, by_text=sort_array(transform(candidates, lookup_ngram))
    )
    repeated_ngrams = _filter_adjacent_duplicates("by_text", lambda ngram: ngram.text)
    return df.withColumn("repeated_windows", repeated_ngrams.start).drop(
        "by_hash", "by_text"
    )


def _filter_adjacent_duplicates(
    array_col: str, key_fn: Callable[[Column], Column]
) -> Column:
    def has_adjacent_duplicate(item: Column, index: Column) -> Column:
        return key_fn(item).isin(
            key_fn(get(array_col, index - 1)), key_fn(get(array_col, index + 1))
        )

    return F.filter(array_col, has_adjacent_duplicate)


def _count_covered_words(starts: Column) -> Column:
    covered_positions = transform(
        starts, lambda start: sequence(start, start + REPEAT_WINDOW - 1)
    )
    return size(array_distinct(flatten(covered_positions)))


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def _count_occurrences(items: Column, value: str) -> Column:
    return size(F.filter(items, lambda item: item == value))


def _build_alternation_pattern(phrases: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"
