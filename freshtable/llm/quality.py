"""Document-level quality rules and host-level quality filtering.

If most of a host's documents fail, its remaining documents are rejected too. Raw failure rates
are noisy for small hosts, so each is first shrunk towards a beta prior fitted to all hosts.
Everything is computed with built-in functions, and only metrics are shuffled, never text.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    isnotnull,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_parse_url,
    when,
    xxhash64,
    zip_with,
)

from freshtable.llm.rows import WHITESPACE, drop_rows, row_key, text_or_empty
from freshtable.operators.joins import broadcast_if_small, lookup_join
from freshtable.sources.scratch import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD = f"[^{WHITESPACE}]+"
_SYMBOL = "[#*$%&|<>]"
_NON_SPACE_WHITESPACE = WHITESPACE.replace(" ", "")
# Wide enough for any array index.
_POSITION_BITS = 31

# Bounds on the prior strength, in documents. The upper bound applies when hosts don't differ.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


class QualityRules(NamedTuple):
    """Quality thresholds. The first two reject a document; the next three only penalise its host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_lines_per_100_words: int = 5
    max_mean_word_length: int = 15
    # A host is rejected if its pass rate is below this fraction of the corpus pass rate.
    min_relative_pass_rate: float = 0.5


class BetaPrior(NamedTuple):
    """A beta prior on failure rates, parameterised by mean and strength (alpha + beta)."""

    mean: float
    strength: float


def evaluate_quality(
    docs: DataFrame, host_column: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, quality metrics, and document and host results for each input row.

    - ``n_words`` and ``word_chars``: count and total length of words, split on ASCII whitespace.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in a trigram that occurs more than once in the text.
    - ``base_failed``: too few words, or too many repeated words.
    - ``kept``: neither the document nor its host is rejected.
    - ``host``, ``host_failure_rate`` (smoothed), ``host_rejected`` and ``row_key``.

    ``host_column`` holds a hostname or URL; case and a leading ``www.`` are ignored. Rows without
    a host are evaluated on text alone. Null text has no words, so it fails. Duplicate rows are
    all counted and get the same result; ids may be null. Other columns are ignored.
    """
    metrics = materialize(_compute_metrics(docs, host_column), "measures")
    base_failed, soft_failed = _failure_conditions(rules)
    failures = count_if(base_failed | soft_failed).alias("failures")
    by_host = metrics.filter(isnotnull("host")).groupBy("host")
    host_stats = materialize(
        by_host.agg(count("*").alias("documents"), failures), "hosts"
    )

    prior = fit_prior(host_stats)
    failure_rate = (col("failures") + prior.mean * prior.strength) / (
        col("documents") + prior.strength
    )
    is_rejected = 1 - failure_rate < rules.min_relative_pass_rate * (1 - prior.mean)
    host_results = host_stats.select(
        "host", failure_rate.alias("host_failure_rate"), is_rejected.alias("rejected")
    )

    host_rejected = coalesce("rejected", lit(False))
    return lookup_join(
        metrics, broadcast_if_small(host_results), "host", "left"
    ).select(
        "row_key.doc_id",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~host_rejected).alias("kept"),
        "host",
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
        "row_key",
    )


def drop_rejected(
    docs: DataFrame, host_column: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns and duplicates."""
    return drop_rows(
        docs,
        row_key(host_column),
        evaluate_quality(docs, host_column, rules).filter("NOT kept"),
    )


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit the prior to each host's ``documents`` and ``failures`` by the method of moments.

    The within-host correlation is estimated from the overdispersion of the failure rates
    (Kleinman, "Proportions with extraneous variance", 1973).
    """
    size = col("documents").cast("double")
    failures = col("failures").cast("double")
    sums = [
        F.sum(term)
        for term in (size, size * size, failures, failures * failures / size)
    ]
    num_hosts, num_docs, size_squares, num_failures, rate_squares = host_stats.agg(
        count("*"), *sums
    ).first()
    mean = num_failures / num_docs if num_hosts else 0.0
    if num_hosts < 2 or num_docs == num_hosts or mean in (0, 1):
        return BetaPrior(mean, _STRONGEST_PRIOR)
    overdispersion = (rate_squares - mean * num_failures) / (mean * (1 - mean)) - (
        num_hosts - 1
    )
    correlation = overdispersion / (
        num_docs - size_squares / num_docs - (num_hosts - 1)
    )
    strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
    return BetaPrior(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))


def _failure_conditions(rules: QualityRules) -> tuple[Column, Column]:
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = map(
        col, METRIC_COLUMNS
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    soft_failed = (
        (100 * n_symbols > rules.max_symbols_per_100_words * n_words)
        | (100 * n_dup_lines > rules.max_dup_lines_per_100_words * n_words)
        | (word_chars > rules.max_mean_word_length * n_words)
    )
    return base_failed, soft_failed


def _compute_metrics(docs: DataFrame, host_column: str) -> DataFrame:
    text = text_or_empty()
    normalized_text = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), _NON_SPACE_WHITESPACE, text
    )
    tokenized = docs.select(
        row_key(host_column).alias("row_key"),
        _normalize_host(col(host_column).cast("string")).alias("host"),
        length(text).alias("chars"),
        regexp_count(text, lit(_SYMBOL)).alias("symbols"),
        split(normalized_text, " ").alias("between_blanks"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
    )
    with_trigrams = (
        tokenized.withColumn("words", array_remove("between_blanks", ""))
        .withColumn("codes", _sorted_trigram_codes(col("words")))
        .withColumn("windows", _candidate_repeated_trigrams(col("words"), col("codes")))
    )
    metric_exprs = (
        F.size("words"),
        col("chars") - (F.size("between_blanks") - 1),
        col("symbols"),
        F.size("lines") - F.size(array_distinct("lines")),
        _count_words_in_repeated_trigrams(col("windows")),
    )
    metrics = [
        expr.cast("bigint").alias(name)
        for name, expr in zip(METRIC_COLUMNS, metric_exprs)
    ]
    return with_trigrams.select("row_key", "host", *metrics)


def _normalize_host(host_or_url: Column) -> Column:
    hostname = lower(
        coalesce(try_parse_url(host_or_url, lit("HOST")), trim(host_or_url))
    )
    return nullif(regexp_replace(hostname, r"^www\.", ""), lit(""))


def _trigram_at(words: Column, position: Column) -> list[Column]:
    return [get(words, position), get(words, position + 1), get(words, position + 2)]


def _sorted_trigram_codes(words: Column) -> Column:
    """Pack each trigram's hash (high bits) and position (low bits) into an integer, then sort.

    Sorting integers is many times faster than sorting strings.
    """

    def encode_trigram(_: Column, position: Column) -> Column:
        trigram_hash = xxhash64(*_trigram_at(words, position))
        return shiftleft(trigram_hash, _POSITION_BITS).bitwiseOR(position)

    placeholders = array_repeat(lit(0), F.size(words) - 2)
    return sort_array(transform(placeholders, encode_trigram))


def _candidate_repeated_trigrams(words: Column, codes: Column) -> Column:
    """Return (words, position) for trigrams that share a hash, sorted so equal ones are adjacent.

    The final comparison uses the words, so hash collisions do not affect the counts.
    """

    def has_duplicate_hash(code: Column, index: Column) -> Column:
        adjacent_codes = get(codes, index - 1), code, get(codes, index + 1)
        prev_hash, current_hash, next_hash = (
            shiftright(c, _POSITION_BITS) for c in adjacent_codes
        )
        return (current_hash == prev_hash) | (current_hash == next_hash)

    def decode_trigram(code: Column) -> Column:
        position = code.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        trigram = concat_ws(" ", *_trigram_at(words, position))
        return struct(trigram.alias("words"), position.alias("position"))

    return sort_array(transform(F.filter(codes, has_duplicate_hash), decode_trigram))


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    def positions_if_equal(left: Column, right: Column) -> Column:
        positions = [
            trigram["position"] + offset
            for trigram in (left, right)
            for offset in range(3)
        ]
        return when(left["words"] == right["words"], array(*positions))

    repeated_positions = zip_with(
        trigrams, F.slice(trigrams, 2, F.size(trigrams)), positions_if_equal
    )
    return F.size(array_distinct(flatten(array_compact(repeated_positions))))
