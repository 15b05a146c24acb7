"""Rule-based quality filtering as a short-circuit cascade, in DataFrame operations only.

A document is rejected by the first rule that it breaks, and later rules are not evaluated for it.
Each rule is timed and tried on a sample, and the rules that reject the most per second go first.
The order decides the cost and the reason that is reported, never the verdict.
"""

import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeline.llm.tables import WHITE_SPACE, bounded_sample, let, text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20

# Passages repeat if they share this many words in a row. It must be a power of two.
WINDOW_WORDS = 8

# No rule counts as cheaper than this share of the time that it takes just to pass over the sample.
MIN_COST_FRACTION = 0.02

# How many times a rule's trials evaluate it on each sampled text.
BENCHMARK_REPEATS = (1, 4, 16, 64)

Measure = Callable[[Column], Column]


def n_words(text: Column) -> Column:
    """How many runs of characters other than white space the text has."""
    return F.size(_words(text))


def word_chars(text: Column) -> Column:
    """How many characters its words have."""
    return F.length(_remove_characters(text, WHITE_SPACE))


def n_symbols(text: Column) -> Column:
    """How many of its characters are among ``SYMBOLS``."""
    return F.octet_length(text) - F.octet_length(_remove_characters(text, SYMBOLS))


def n_lines(text: Column) -> Column:
    """How many of its lines have a word."""
    return F.size(_non_blank_lines(text))


def n_dup_lines(text: Column) -> Column:
    """How many of its lines have a word and equal an earlier line."""
    return let(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def n_letters(text: Column) -> Column:
    """How many of its characters are letters or their accents, in any script."""
    return F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", ""))


def n_capitals(text: Column) -> Column:
    """How many of its characters are upper-case letters."""
    return F.regexp_count(text, F.lit(r"\p{Lu}"))


def n_repeat_words(text: Column) -> Column:
    """How many of its words lie in a window of ``WINDOW_WORDS`` words that occurs more than once.

    Windows are hashed and sorted to find suspects, and only those are compared word by word.
    """

    def covered(words: Column) -> Column:
        def window_at(start: Column) -> Column:
            passage = F.concat_ws(" ", *(words[start + i] for i in range(WINDOW_WORDS)))
            return F.struct(passage.alias("passage"), start.alias("start"))

        # The low half of a key is the window's place, the high half its hash.
        keys = F.transform(
            _window_hashes(words),
            lambda h, i: F.shiftleft(h.cast("bigint"), 32).bitwiseOR(i),
        )
        suspects = _filter_repeated(keys, lambda key: F.shiftright(key, 32))
        starts = F.transform(
            suspects, lambda key: key.bitwiseAND(0x7FFFFFFF).cast("int")
        )
        windows = F.transform(starts, window_at)
        repeated = _filter_repeated(windows, lambda window: window["passage"])
        return let(F.sort_array(repeated["start"]), _union_of_windows)

    return let(_words(text), covered)


@dataclass(frozen=True)
class Rule:
    """A reason to reject a text: ``rejects`` gets the values of ``measures``, in their order."""

    name: str
    measures: tuple[Measure, ...]
    rejects: Callable[..., Column]


TOO_SHORT = Rule("too_short", (n_words,), lambda words: words < MIN_WORDS)
REPETITIVE = Rule(
    "repetitive",
    (n_repeat_words, n_words),
    lambda repeated, words: 100 * repeated > 30 * words,
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", (n_symbols, n_words), lambda symbols, words: 4 * symbols > words),
    Rule(
        "repeated_lines", (n_dup_lines, n_lines), lambda dups, lines: 2 * dups > lines
    ),
    Rule("short_words", (word_chars, n_words), lambda chars, words: chars < 2 * words),
    Rule("long_words", (word_chars, n_words), lambda chars, words: chars > 20 * words),
    Rule(
        "few_letters",
        (n_letters, word_chars),
        lambda letters, chars: 2 * letters < chars,
    ),
    Rule(
        "shouting",
        (n_capitals, word_chars),
        lambda capitals, chars: 2 * capitals > chars,
    ),
)


@dataclass(frozen=True)
class Estimate:
    """What a rule did on the sample: its seconds, and the share of the documents it rejected."""

    rule: Rule
    cost: float
    selectivity: float


def evaluate_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[Measure] = (),
    sample_rows: int = 2_000,
) -> DataFrame:
    """``doc_id``, the measures in ``report`` under their names, and ``rejected_by``.

    ``rejected_by`` names the first rule of the cascade that the text breaks, and is null if it
    breaks none. Reported measures are computed for every document, so rules get them for free.

    A null text is an empty one, whose measures are all zero. Each row is judged alone, repeated
    ones too, on its whole text of any length. Other columns are ignored, and an empty table gives
    no rows.
    """
    known = {measure: measure.__name__ for measure in report}
    values = [
        _resolve_measure(measure, {}).alias(name) for measure, name in known.items()
    ]
    measured = docs.select("doc_id", "text", *values)
    cascade = [
        estimate.rule for estimate in plan_cascade(docs, rules, report, sample_rows)
    ]
    reason = _first_violated_rule(
        cascade, {measure: F.col(name) for measure, name in known.items()}
    )
    return measured.select("doc_id", *known.values(), reason.alias("rejected_by"))


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2_000
) -> DataFrame:
    """The rows of ``docs`` whose text breaks none of ``rules``, with all columns untouched.

    Rows are judged as by :func:`judge_documents`. Under the default rules, null and empty texts go.
    """
    cascade = [estimate.rule for estimate in plan_cascade(docs, rules, (), sample_rows)]
    return docs.filter(_first_violated_rule(cascade, {}).isNull())


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule], free: Sequence[Measure], sample_rows: int
) -> list[Estimate]:
    """Try ``rules`` on at most ``sample_rows`` documents and put them in their best order."""
    known = {measure: measure.__name__ for measure in free}
    sample = bounded_sample(docs.select("doc_id", "text"), "doc_id", sample_rows)
    sample = sample.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    sample = sample.select(
        "text", *(_resolve_measure(m, {}).alias(name) for m, name in known.items())
    )
    broken = [_violates_rule(rule, known) for rule in rules]

    def seconds(condition: Column, repeats: int) -> float:
        trial = sample.select("*", F.explode(F.array_repeat(F.lit(0), repeats))).select(
            condition
        )
        start = time.perf_counter()
        trial.write.format("noop").mode("append").save()
        return time.perf_counter() - start

    @cache
    def overhead(repeats: int) -> float:
        return min(seconds(F.col("text").isNull(), repeats) for _ in range(2))

    sample.cache()
    try:
        # This also fills the cache and warms up the rules before they are timed.
        outcomes = sample.groupBy(F.array(*broken)).count().collect()
        costs = [
            estimate_cost_per_pass(partial(seconds, rule), overhead) for rule in broken
        ]
    finally:
        sample.unpersist()
    return order_rules(
        rules, costs, Counter({tuple(flags): n for flags, n in outcomes})
    )


def estimate_cost_per_pass(
    seconds: Callable[[int], float], overhead: Callable[[int], float]
) -> float:
    """What one pass costs, given the ``seconds`` and the idle ``overhead`` of a job of several.

    Starting a job can take far longer than a cheap rule, so the passes grow until their work
    outweighs the overhead. That must hold twice, lest one delayed job be taken for work.
    """
    for repeats in BENCHMARK_REPEATS:
        idle = overhead(repeats)
        work = seconds(repeats) - idle
        if work >= idle:
            work = min(work, seconds(repeats) - idle)
        if work >= idle:
            break
    return max(work, MIN_COST_FRACTION * idle) / repeats


def order_rules(
    rules: Sequence[Rule], costs: Sequence[float], outcomes: Counter
) -> list[Estimate]:
    """Order ``rules`` by rejections per cost, counting only what earlier rules let through.

    ``outcomes`` counts the sampled documents by which of the rules they break. Among equals, the
    cheaper rule comes first.
    """
    total = max(outcomes.total(), 1)
    waiting, surviving, ordered = list(range(len(rules))), dict(outcomes), []

    def rejected(number: int, documents: dict) -> int:
        return sum(count for flags, count in documents.items() if flags[number])

    while waiting:
        best = max(
            waiting, key=lambda n: (rejected(n, surviving) / costs[n], -costs[n])
        )
        waiting.remove(best)
        ordered.append(
            Estimate(rules[best], costs[best], rejected(best, outcomes) / total)
        )
        surviving = {
            flags: count for flags, count in surviving.items() if not flags[best]
        }
    return ordered


def _resolve_measure(measure: Measure, known: dict[Measure, str]) -> Column:
    return (
        F.col(known[measure])
        if measure in known
        else measure(text_or_empty()).cast("bigint")
    )


def _violates_rule(rule: Rule, known: dict[Measure, str]) -> Column:
    return rule.rejects(
        *(_resolve_measure(measure, known) for measure in rule.measures)
    )


def _first_violated_rule(
    cascade: Sequence[Rule], values: dict[Measure, Column]
) -> Column:
    """The name of the first rule that is broken, given the ``values`` of some measures.

    Every other measure is computed once, and only when the first rule that needs it is reached.
    """
    if not cascade:
        return F.lit(None).cast("string")
    rule, *later = cascade
    for measure in rule.measures:
        if measure not in values:
            return let(
                _resolve_measure(measure, {}),
                lambda v: _first_violated_rule(cascade, values | {measure: v}),
            )
    is_broken = rule.rejects(*(values[measure] for measure in rule.measures))
    return F.when(is_broken, rule.name).otherwise(_first_violated_rule(later, values))


def _words(text: Column) -> Column:
    # Splitting at one plain character is several times faster than matching a pattern.
    spaced = reduce(
        lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), WHITE_SPACE[1:], text
    )
    return F.array_remove(F.split(spaced, " "), "")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _remove_characters(text: Column, characters: str) -> Column:
    return reduce(
        lambda rest, character: F.replace(rest, F.lit(character)), characters, text
    )


def _window_hashes(words: Column) -> Column:
    """A 32-bit hash for each window, made by doubling the span of the words' own hashes."""

    def doubled(hashes: Column, span: int) -> Column:
        def pairs(values: Column) -> Column:
            count = F.greatest(F.size(values) - span, F.lit(0))
            halves = F.slice(values, 1, count), F.slice(values, 1 + span, count)
            return F.zip_with(*halves, lambda a, b: F.hash(a, b))

        return let(hashes, pairs)

    spans = [1 << step for step in range(WINDOW_WORDS.bit_length() - 1)]
    return reduce(doubled, spans, F.transform(words, lambda word: F.hash(word)))


def _filter_repeated(values: Column, key: Callable[[Column], Column]) -> Column:
    """The elements that share their ``key`` with another. They must sort by that key first."""

    def with_equal_neighbour(ordered: Column) -> Column:
        def equals(value: Column, other: Column) -> Column:
            return key(value) == key(F.get(ordered, other))

        return F.filter(
            ordered, lambda value, i: equals(value, i - 1) | equals(value, i + 1)
        )

    return let(F.sort_array(values), with_equal_neighbour)


def _union_of_windows(starts: Column) -> Column:
    """How many words the windows at the ascending ``starts`` cover together."""
    added = F.transform(
        starts, lambda s, i: F.least(s - F.get(starts, i - 1), F.lit(WINDOW_WORDS))
    )
    return F.aggregate(added, F.lit(0), lambda total, words: total + words)
