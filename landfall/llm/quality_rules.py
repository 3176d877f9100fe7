"""Quality filtering with count-based rules and a hashed n-gram likelihood ratio, using only built-in Spark functions.

The ratio follows Xie et al., "Data selection for language models via importance resampling", 2023. Unigrams and
bigrams are hashed into buckets, and one multinomial over the buckets is fitted to trusted text and one to the raw
corpus. A text's score is the mean log ratio of its n-grams: near zero if it resembles the trusted text, and strongly
negative if its n-grams occur only in the raw corpus. A fixed threshold replaces the paper's sampling step.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from landfall.functions.columns import bind, column
from landfall.llm.corpus import WORD_PATTERN, doc_id, sample_labels, sanitize_text

BUCKETS = 2**14
# Total pseudo-count added to the trusted counts, following the raw distribution, to down-weight sparse evidence.
SMOOTHING = 2 * BUCKETS
MAX_TRUSTED = 50_000
# In nats per n-gram.
MIN_LOG_RATIO = -0.25
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# A token is a run of letters and digits, or a run of punctuation and symbols.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _drop_first(values: Column, n: int) -> Column:
    return F.slice(values, n + 1, size(values))


def _ngram_hashes(text: Column) -> Column:
    def append_bigrams(tokens: Column) -> Column:
        return concat(
            tokens,
            transform(
                _drop_first(tokens, 1), lambda token, i: F.hash(tokens[i], token)
            ),
        )

    return bind(
        transform(
            regexp_extract_all(text, lit(TOKEN_PATTERN), 0), lambda token: F.hash(token)
        ),
        append_bigrams,
    )


def _bucket(ngram: Column) -> Column:
    return ngram.bitwiseAND(BUCKETS - 1)


def _bucket_counts(docs: DataFrame) -> list[int]:
    """Count the corpus's n-grams per bucket. Each task shuffles at most one row per bucket."""
    ngrams = docs.select(explode(_ngram_hashes(sanitize_text())).alias("ngram"))
    counts = dict(ngrams.groupBy(_bucket(col("ngram"))).count().collect())
    return [counts.get(bucket, 0) for bucket in range(BUCKETS)]


def sample_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_trusted: int = MAX_TRUSTED
) -> DataFrame:
    """Return the documents labelled good in a sample of at most `max_trusted` labelled ids; see `sample_labels`."""
    good_labels = sample_labels(labels, max_trusted).filter("good")
    return docs.select(doc_id(), "text").join(good_labels, "doc_id", "left_semi")


class LikelihoodRatio:
    """Likelihood ratio of multinomials fitted to all trusted and all raw n-grams.

    Without trusted text, every log ratio is 0.
    """

    def __init__(self, trusted: DataFrame, raw: DataFrame):
        trusted_counts = _bucket_counts(trusted)
        raw_counts = _bucket_counts(raw)
        trusted_total = sum(trusted_counts) + SMOOTHING
        raw_total = sum(raw_counts) + BUCKETS
        raw_probs = [(count + 1) / raw_total for count in raw_counts]
        self.log_ratios = [
            math.log((count + SMOOTHING * raw_prob) / trusted_total / raw_prob)
            for count, raw_prob in zip(trusted_counts, raw_probs)
        ]

    def score(self, text: Column) -> Column:
        """Return the mean log ratio of a text's n-grams, or 0 if it has none."""
        # One string, which the optimiser folds into a constant array, is far cheaper than a literal per bucket.
        ratios = split(
            lit(",".join(f"{ratio:.5f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")

        def mean_log_ratio(ngrams: Column) -> Column:
            total = aggregate(
                ngrams, lit(0.0), lambda acc, ngram: acc + ratios[_bucket(ngram)]
            )
            return total / greatest(size(ngrams), lit(1))

        return bind(_ngram_hashes(text), mean_log_ratio)


def _filter_adjacent_duplicates(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the items of a sorted array that have the same key as an adjacent item."""

    def keep_duplicates(items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(key(get(items, i - 1)), key(get(items, i + 1)))

        return F.filter(items, is_duplicate)

    return bind(sorted_items, keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting integers is far cheaper than sorting strings, so each trigram is first packed into a long, with its hash in
    the high bits and its position in the low bits. Only the few trigrams that share a hash are compared as text.
    """

    def pack_trigram(third_word: Column, i: Column) -> Column:
        return (
            shiftleft(F.hash(words[i], words[i + 1], third_word).cast("long"), 32) + i
        )

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *(words[start + offset] for offset in range(3))).alias(
                "text"
            ),
            start.alias("at"),
        )

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(3))
        )
        return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)

    candidates = _filter_adjacent_duplicates(
        sort_array(transform(_drop_first(words, 2), pack_trigram)),
        lambda packed: shiftright(packed, 32),
    )
    repeated = _filter_adjacent_duplicates(
        sort_array(transform(candidates, unpack_trigram)),
        lambda trigram: trigram["text"],
    )
    return bind(sort_array(repeated["at"]), count_covered_words)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of `TEXT_METRICS` for a non-null text.

    The metrics count words, code points in words, `SYMBOL_PATTERN` matches, lines that contain a word and duplicate
    an earlier line, and words in repeated trigrams.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    n_dup_lines = bind(lines, lambda items: size(items) - size(array_distinct(items)))

    def build_metrics(words: Column) -> Column:
        counts = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(SYMBOL_PATTERN)),
        )
        values = *counts, n_dup_lines, _count_repeated_words(words)
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(TEXT_METRICS, values)
            )
        )

    return bind(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_metrics)


def _quality_result(ratio: LikelihoodRatio, min_log_ratio: float) -> Column:
    def apply_rules(signals: Column) -> Column:
        metrics = signals["measures"]
        log_ratio = signals["log_ratio"]
        is_repetitive = (
            100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < MIN_WORDS) | is_repetitive
        passed = ~base_failed & (log_ratio >= min_log_ratio)
        metric_cols = (metrics[name].alias(name) for name in TEXT_METRICS)
        return struct(
            *metric_cols,
            base_failed.alias("base_failed"),
            passed.alias("kept"),
            log_ratio.alias("log_ratio"),
        )

    def evaluate_text(text: Column) -> Column:
        return bind(
            struct(
                compute_text_metrics(text).alias("measures"),
                ratio.score(text).alias("log_ratio"),
            ),
            apply_rules,
        )

    return bind(sanitize_text(), evaluate_text)


def evaluate_quality(
    docs: DataFrame, ratio: LikelihoodRatio, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add the `TEXT_METRICS`, `base_failed`, `kept` and `log_ratio` columns, without a shuffle.

    A text fails the base rules if it has fewer than `MIN_WORDS` words, or if over `MAX_REPEAT_PERCENT` percent of its
    words are in repeated trigrams. It is kept if it passes them and its log ratio is at least `min_log_ratio`. Null
    or empty text gets 0 for every metric and fails. The result depends only on the text, so null ids and duplicate
    rows do not affect it. Existing columns with the same names are replaced. Empty input returns an empty DataFrame.
    """
    passthrough_cols = docs.drop(
        *TEXT_METRICS, "base_failed", "kept", "log_ratio"
    ).columns
    # Emit the result through a generator so it is computed only once, even with a downstream filter on it.
    return docs.select(
        *map(column, passthrough_cols),
        inline(array(_quality_result(ratio, min_log_ratio))),
    )


def filter_by_quality(
    docs: DataFrame, ratio: LikelihoodRatio, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, without adding columns."""
    return docs.filter(_quality_result(ratio, min_log_ratio)["kept"])
