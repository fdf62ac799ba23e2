"""Heuristic quality rules: a table of thresholds, compiled into one Spark projection.

The ratios follow Rae et al., "Scaling Language Models" (2021), appendix A. All rules use built-in
row-level expressions, so they need no Python UDF or shuffle and are unaffected by skew.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    rtrim,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from runrate.functions.columns import alias_columns
from runrate.llm.words import NOT_SPACE, STOP_WORDS, coalesce_empty, extract_words

REPEAT_WINDOW = 8
SYMBOL = r"[#*$%&|<>]"
WORD_WITHOUT_LETTER = r"\s[^\s\p{L}]++(?!\S)"
BULLET_LINE = r"^\s*+[-*•‣◦▪]\s"
ELLIPSIS_LINE = r"(?:\.\.\.|…)\s*+$"


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a count, or on its ratio to the count named by ``per``."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """Return whether ``counts`` violate the rule. Integer arithmetic keeps the bounds exact."""
        count = counts[self.count]
        total = counts[self.per] if self.per else lit(1)

        def compare_to(bound: float) -> Column:
            ratio = Fraction(bound).limit_denominator(10**6)
            return count * ratio.denominator - total * ratio.numerator

        too_low = lit(False) if self.at_least is None else compare_to(self.at_least) < 0
        too_high = lit(False) if self.at_most is None else compare_to(self.at_most) > 0
        return too_low | too_high


QUALITY_RULES = (
    QualityRule("too_short", "n_words", at_least=20),
    QualityRule("word_length", "word_chars", per="n_words", at_least=2.5, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("capitals", "n_capitals", per="word_chars", at_most=0.4),
    QualityRule(
        "words_without_letters", "n_letterless_words", per="n_words", at_most=0.3
    ),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.03),
    QualityRule("echoed_words", "n_echo_words", per="n_words", at_most=0.3),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", at_most=0.3),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add quality counts over the full ``text``, the names of its ``broken_rules``, and ``kept``.

    Null text is treated as empty and fails as too short. Duplicate rows are preserved and get the
    same result. Input columns that share a name with an output column are overwritten. Text in a
    language not covered by ``stop_words`` fails that rule, so pass stop words for every target
    language. Empty input returns no rows.
    """
    report = _report(rules, stop_words)
    assessed = docs.select(struct("*").alias("row"), report.alias("report"))
    result_cols = [
        "report.counts.*",
        "report.broken_rules",
        _passes_all_rules(col("report")).alias("kept"),
    ]
    passthrough = docs.drop(*assessed.select(*result_cols).columns).columns
    return assessed.select(
        *(col("row")[name].alias(name) for name in passthrough), *result_cols
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that :func:`assess_quality` marks as ``kept``, unchanged."""
    return docs.where(_passes_all_rules(_report(rules, stop_words)))


def _passes_all_rules(report: Column) -> Column:
    return size(report["broken_rules"]) == 0


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if a lambda references it."""
    return transform(array(value), lambda computed: func(computed))[0]


def _report(rules: Sequence[QualityRule], stop_words: Collection[str]) -> Column:
    def apply_rules(counts: Column) -> Column:
        names = array(*(when(rule.is_broken(counts), rule.name) for rule in rules))
        violations = array_compact(names.cast("array<string>"))
        return struct(counts.alias("counts"), violations.alias("broken_rules"))

    text = coalesce_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    parts = struct(extract_words(text).alias("words"), lines.alias("lines"))
    counts = _evaluate_once(
        parts, lambda part: _counts(text, part["words"], part["lines"], stop_words)
    )
    return _evaluate_once(counts, apply_rules)


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def is_stop_word(word: Column) -> Column:
        case_variants = {*stop_words, *map(str.capitalize, stop_words)}
        return rtrim(word, lit(".,")).isin(sorted(case_variants))

    padded = concat(lit(" "), text)
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_letterless_words": regexp_count(padded, lit(WORD_WITHOUT_LETTER)),
        "n_stop_words": size(F.filter(words, is_stop_word)),
        "n_echo_words": size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(F.filter(lines, lambda line: line.rlike(BULLET_LINE))),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE))
        ),
    }
    return struct(
        *alias_columns({name: count.cast("long") for name, count in counts.items()})
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by sliding windows (n-grams) that occur more than once.

    Most texts have no repeats, which distinct window hashes prove, so only the rest need a sort.
    """
    n_windows = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(1), n_windows)

    def build_window(start: Column) -> Column:
        window = concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
        return struct(window.alias("words"), start.alias("start"))

    hashes = _window_hashes(words, REPEAT_WINDOW)
    repeat_starts = _evaluate_once(
        sort_array(transform(starts, build_window)), _find_repeat_starts
    )
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(_evaluate_once(repeat_starts, _count_covered_words))
    )


def _window_hashes(words: Column, width: int) -> Column:
    """Hash each window by combining the hashes of its halves. ``width`` must be a power of two."""
    if width == 1:
        return transform(words, lambda word: xxhash64(word))
    half = width // 2

    def combine_halves(hashes: Column) -> Column:
        left, right = (
            F.slice(hashes, start, size(hashes) - half) for start in (1, half + 1)
        )
        return zip_with(left, right, lambda a, b: shiftleft(a, half).bitwiseXOR(b))

    return _evaluate_once(_window_hashes(words, half), combine_halves)


def _find_repeat_starts(sorted_windows: Column) -> Column:
    def start_if_repeated(window: Column, index: Column) -> Column:
        previous, following = (
            get(sorted_windows, index + step)["words"] for step in (-1, 1)
        )
        return when(window["words"].isin(previous, following), window["start"])

    return sort_array(array_compact(transform(sorted_windows, start_if_repeated)))


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return least(start - get(starts, index - 1), lit(REPEAT_WINDOW))

    return aggregate(
        transform(starts, count_newly_covered), lit(0), lambda acc, x: acc + x
    )
