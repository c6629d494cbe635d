"""Quality rules, applied as a short-circuit cascade made only of Spark's built-in functions.

A sample shows how long each rule takes and how often it rejects. The rules then form one ``CASE`` in order of
rejections per nanosecond, so a bad document meets few rules. The order decides speed and which rule is blamed, never
whether a document is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    octet_length,
    posexplode,
    reflect,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from covercast.llm.texts import (
    WHITESPACE_CHARS,
    DOC_ID,
    let,
    text_or_empty,
    split_words,
)

SAMPLE_ROWS = 2000
WINDOW_WORDS = 3
_POSITION_BITS = 31
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


@dataclass(frozen=True)
class Rule:
    """``measure`` takes a text and its words. ``rejects`` takes that measure and the number of words."""

    name: str
    measure: Callable[[Column, Column], Column]
    rejects: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class RuleProfile:
    """What a rule costs per sampled document, and the share of them that it rejects."""

    rule: Rule
    nanoseconds: float
    rejected: float


def n_words(text: Column, words: Column) -> Column:
    """The number of words."""
    return F.size(words).cast("long")


def word_chars(text: Column, words: Column) -> Column:
    """The number of code points in words."""
    return length(concat_ws("", words)).cast("long")


def n_symbols(text: Column, words: Column) -> Column:
    """The number of characters that are typical of markup, tables and spam."""
    return regexp_count(text, lit("[#*$%&|<>]")).cast("long")


def n_dup_lines(text: Column, words: Column) -> Column:
    """The number of lines that hold a word and equal an earlier line."""
    return let(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(array_distinct(lines)),
    ).cast("long")


def n_repeat_words(text: Column, words: Column) -> Column:
    """The number of words that lie in a three-word window which the text holds more than once.

    Sorting numbers is far cheaper than sorting strings, so each window is first a hash with its place in the low
    bits. Only the windows whose hash repeats are then compared as text.
    """

    def window(place: Column) -> list[Column]:
        return [words[place + step] for step in range(WINDOW_WORDS)]

    def spelled_out(tag: Column) -> Column:
        place = tag.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *window(place)).alias("window"), place.alias("place")
        )

    places = sequence(lit(0), F.size(words) - WINDOW_WORDS)
    tags = transform(
        places,
        lambda place: shiftleft(xxhash64(*window(place)), _POSITION_BITS).bitwiseOR(
            place
        ),
    )
    suspects = _find_duplicate_items(tags, lambda tag: shiftright(tag, _POSITION_BITS))
    repeats = _find_duplicate_items(
        transform(suspects, spelled_out), lambda found: found["window"]
    )
    covered = transform(
        repeats,
        lambda found: sequence(found["place"], found["place"] + (WINDOW_WORDS - 1)),
    )
    return (
        when(F.size(words) > WINDOW_WORDS, F.size(array_distinct(flatten(covered))))
        .otherwise(0)
        .cast("long")
    )


def repeated_line_share(text: Column, words: Column) -> Column:
    """The share of the bytes in lines that belongs to repetitions of an earlier line."""

    def size(lines: Column) -> Column:
        return octet_length(concat_ws("", lines))

    def share(lines: Column) -> Column:
        return let(
            size(lines),
            lambda whole: try_divide(whole - size(array_distinct(lines)), whole),
        )

    return let(_non_blank_lines(text), share)


def n_digits(text: Column, words: Column) -> Column:
    """The number of ASCII digits."""
    return regexp_count(text, lit("[0-9]")).cast("long")


def n_undecoded(text: Column, words: Column) -> Column:
    """The number of replacement characters, which a wrong character set leaves behind."""
    return (
        when(
            text.contains(_REPLACEMENT_CHAR), regexp_count(text, lit(_REPLACEMENT_CHAR))
        )
        .otherwise(0)
        .cast("long")
    )


def has_placeholder(text: Column, words: Column) -> Column:
    """Whether the text holds a page template's filler."""
    return text.contains("Lorem ipsum dolor") | text.contains("lorem ipsum dolor")


BASE_RULES = (
    Rule("too_short", n_words, lambda count, _: count < 50),
    Rule(
        "repeated_words",
        n_repeat_words,
        lambda repeats, count: 100 * repeats > 50 * count,
    ),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", n_symbols, lambda symbols, count: 10 * symbols > count),
    Rule(
        "word_length",
        word_chars,
        lambda chars, count: ~chars.between(3 * count, 12 * count),
    ),
    Rule("repeated_lines", repeated_line_share, lambda share, _: share > 0.3),
    Rule("digits", n_digits, lambda digits, count: digits > 2 * count),
    Rule("undecoded", n_undecoded, lambda marks, count: 20 * marks > count),
    Rule("placeholder", has_placeholder, lambda found, _: found),
)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 42,
) -> list[RuleProfile]:
    """Each rule's cost and selectivity on about ``sample_rows`` documents, most rejections per cost first.

    The executors read their own clock between rules, so scheduling and reading do not blur the costs. Rules that
    reject nothing go cheapest first, and an empty table leaves the order as given.
    """
    text = text_or_empty()

    def clock() -> Column:
        return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def trials(words: Column) -> Column:
        verdicts = [
            _fails_rule(rule, rule.measure(text, words), words).cast("int")
            for rule in rules
        ]
        return array(
            *[
                struct(
                    clock().alias("start"), v.alias("rejected"), clock().alias("end")
                )
                for v in verdicts
            ]
        )

    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed)
    timed = sample.select(
        posexplode(let(split_words(text), trials)).alias("rule", "trial")
    ).select("rule", "trial.*")
    means = timed.groupBy("rule").agg(avg(col("end") - col("start")), avg("rejected"))
    measured = {
        place: (max(cost, 1.0), rejected) for place, cost, rejected in means.collect()
    }
    profiles = [
        RuleProfile(rule, *measured.get(place, (1.0, 0.0)))
        for place, rule in enumerate(rules)
    ]
    return sorted(
        profiles,
        key=lambda profile: (
            -profile.rejected / profile.nanoseconds,
            profile.nanoseconds,
        ),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[Callable] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """``doc_id``, ``n_words``, a column for each measure in ``report``, and ``rejected_by``, null if all rules pass.

    Reported measures are computed once for every document and reused by the cascade; the others only where the
    cascade reaches them. A null or empty text has no words and is too short. Texts of any length are measured
    whole. Each input row, repeated or without an id, gives one output row, and an empty table gives none.
    """
    order = [profile.rule for profile in profile_rules(docs, rules, sample_rows)]
    text = text_or_empty()
    measures = list(dict.fromkeys([n_words, *report]))

    def judged(words: Column) -> Column:
        def with_verdict(values: Column) -> Column:
            known = {measure: values[measure.__name__] for measure in measures}
            return values.withField(
                "rejected_by", _first_failed_rule(order, text, words, known)
            )

        return let(
            struct(
                *[measure(text, words).alias(measure.__name__) for measure in measures]
            ),
            with_verdict,
        )

    return docs.select(DOC_ID, inline(transform(array(split_words(text)), judged)))


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """The rows that ``judge_quality`` does not reject, with all their columns. No text is shuffled."""
    order = [profile.rule for profile in profile_rules(docs, rules, sample_rows)]
    text = text_or_empty()
    return docs.filter(
        let(
            split_words(text), lambda words: _first_failed_rule(order, text, words, {})
        ).isNull()
    )


def _first_failed_rule(
    rules: Sequence[Rule], text: Column, words: Column, known: dict[Callable, Column]
) -> Column:
    blamed = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        value = (
            known[rule.measure] if rule.measure in known else rule.measure(text, words)
        )
        blamed = blamed.when(_fails_rule(rule, value, words), rule.name)
    return blamed


def _fails_rule(rule: Rule, value: Column, words: Column) -> Column:
    return coalesce(rule.rejects(value, F.size(words).cast("long")), lit(False))


def _find_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key another item shares. Sorting the items must bring equal keys together."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, at: (key(item) == key(get(ordered, at - 1)))
            | (key(item) == key(get(ordered, at + 1))),
        )

    return let(sort_array(items), beside_an_equal)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
