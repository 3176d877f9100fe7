"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text independently, and the scores are then partially pooled: a host's rate of good documents
is modelled as drawn around the corpus rate, and a path's rate around its host's. The dispersion is estimated from the
corpus by the method of moments, and determines how far a site with few documents is shrunk toward its parent level.
Each document gets a leave-one-out prior from its site, which is updated with the classifier's evidence for its text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    count,
    exp,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_divide,
    try_parse_url,
    xxhash64,
)

from landfall.llm import arrays
from landfall.llm.boosting import BoostedTrees, base_log_odds, fit_trees
from landfall.llm.corpus import (
    doc_id,
    sample_labels,
    materialize_and_clean_shuffle,
    deterministic_salt,
    sanitize_text,
)
from landfall.operators.skew import SkewAwareLookup

MAX_LABELLED = 30_000
# Bounds on the prior strength, as an equivalent number of documents.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e6

# Byte classes whose proportions are used as features. Any other byte counts as a symbol.
BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\v\f\r",
    b"\n",
    b".,;:'\"()-",
    b"!?",
)
N_FEATURES = len(BYTE_CLASSES) + 5


def parse_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's host, lowercased and without ``www.``, and the first directory of its path."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), r"^/([^/]*)/", 1)


def _extract_features(texts: pa.Array) -> pa.Array:
    """Compute byte class proportions, word count, mean word length and word repetition rates for each text."""
    n_classes = len(BYTE_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1, np.uint8)
    for class_id, class_bytes in enumerate(BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_id
    data, offsets = arrays.flatten_bytes(texts)
    byte_counts = np.stack(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    n_bytes = np.maximum(np.diff(offsets), 1)

    words, offsets = arrays.hash_words(texts)
    n_words = np.maximum(np.diff(offsets), 1)
    repeats_previous = np.zeros(len(words) + 1, bool)
    repeats_previous[1:-1] = words[1:] == words[:-1]
    repeats_previous[offsets] = False
    distinct_words = np.diff(arrays.sorted_unique_per_segment(words, offsets)[1])
    columns = [
        *(
            byte_counts[:, byte_to_class == class_id].sum(axis=1) / n_bytes
            for class_id in range(n_classes)
        ),
        n_words,
        n_bytes / n_words,
        distinct_words / n_words,
        arrays.segment_sums(repeats_previous, offsets) / n_words,
    ]
    return arrays.matrix_to_list_array(np.column_stack(columns))


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, N_FEATURES)


def _fit_classifier(
    doc_features: DataFrame, labels: DataFrame, max_labelled: int
) -> tuple[BoostedTrees, float]:
    """Fit a calibrated classifier, and return it with the base log odds of a good document in the labelled sample."""
    labelled = doc_features.join(sample_labels(labels, max_labelled), "doc_id")
    sample = (
        labelled.orderBy(xxhash64("doc_id", "features"))
        .limit(max_labelled)
        .select("features", "good")
        .toArrow()
    )
    features = _to_feature_matrix(sample["features"].combine_chunks())
    is_good = sample["good"].to_numpy()
    held_out = np.arange(len(is_good)) % 4 == 3
    trees = fit_trees(features[~held_out], is_good[~held_out], trees=40, depth=3)
    return trees.calibrated(features[held_out], is_good[held_out]), base_log_odds(
        is_good
    )


def _estimate_prior_strength(groups: DataFrame, expected_rate: Column) -> float:
    """Estimate the prior strength, in documents, from the overdispersion of the group rates."""
    size = F.col("documents")
    variance = expected_rate * (1 - expected_rate)
    excess_variance = F.sum(
        size * (F.col("good") / size - expected_rate) ** 2 - variance
    )
    correlation = (
        groups.agg(try_divide(excess_variance, F.sum((size - 1) * variance))).first()[0]
        or 0.0
    )
    return max(1 / max(correlation, 1 / MAX_STRENGTH) - 1, MIN_STRENGTH)


def _posterior_mean(
    n_good: Column, n_docs: Column, prior: Column | float, strength: Column | float
) -> Column:
    """Return the posterior mean of a proportion under a beta prior."""
    return (n_good + prior * strength) / (n_docs + strength)


def _site_posteriors(scored: DataFrame) -> DataFrame:
    """Compute per-`site` totals, a prior from the host's other paths, and the host and path posteriors."""
    n_good, n_docs = F.col("good"), F.col("documents")
    sums = F.sum("good").alias("good"), F.sum("documents").alias("documents")
    paths, _ = materialize_and_clean_shuffle(
        scored.withColumn("documents", lit(1)).groupBy("host_key", "site").agg(*sums),
        "paths",
    )
    hosts = paths.groupBy("host_key").agg(*sums, count("*").alias("paths"))
    global_rate = paths.agg((F.sum(n_good) + 1) / (F.sum(n_docs) + 2)).first()[0] or 0.5
    host_strength = _estimate_prior_strength(hosts, lit(global_rate))

    host_totals = hosts.withColumnsRenamed(
        {"good": "host_good", "documents": "host_documents"}
    )
    sites = SkewAwareLookup(host_totals, "host_key", "paths").attach(
        paths, spread=F.col("site")
    )
    host_quality = _posterior_mean(
        F.col("host_good"), F.col("host_documents"), global_rate, host_strength
    )
    path_strength = _estimate_prior_strength(
        sites.filter(n_docs < F.col("host_documents")), host_quality
    )

    # Two variances add up: that of the host rate estimated from the other paths, and that of this path around it.
    n_other_docs = F.col("host_documents") - n_docs
    prior = _posterior_mean(
        F.col("host_good") - n_good, n_other_docs, global_rate, host_strength
    )
    strength = 1 / (1 / path_strength + 1 / (n_other_docs + host_strength))
    return sites.select(
        "site",
        "documents",
        struct(n_good, n_docs, prior.alias("prior"), strength.alias("strength")).alias(
            "pool"
        ),
        host_quality.alias("host_quality"),
        _posterior_mean(n_good, n_docs, prior, strength).alias("path_quality"),
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    min_quality: float = 0.5,
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """Return one row per document with the probability that it is good.

    The columns are `doc_id`, `host`, `path`, the text's `evidence` as a log likelihood ratio, the posterior rates
    `host_quality` and `path_quality`, the document's posterior `quality`, and `kept` (`quality` >= `min_quality`).
    The texts are read once and never shuffled; site aggregates cover all documents.

    A null host, path or text is treated as an empty string. Rows with null or duplicate ids are scored individually
    and each count toward their site. Other columns are ignored. Empty input returns an empty DataFrame. Without
    labels there is no evidence, and every quality is 0.5.

    :param labels: `doc_id` and `quality`, 1 for good and 0 for bad; see `sample_labels`.
    :param max_labelled: the maximum number of labelled documents used to fit and calibrate the classifier.
    """
    host, path = (coalesce(col.cast("string"), lit("")) for col in (host, path))
    features = arrays.map_texts(
        _extract_features, "array<double>", sanitize_text()
    ).alias("features")
    doc_features, _ = materialize_and_clean_shuffle(
        docs.select(doc_id(), host.alias("host"), path.alias("path"), features),
        "features",
    )
    classifier, sample_log_odds = _fit_classifier(doc_features, labels, max_labelled)

    @arrow_udf("double")
    def log_odds(features: pa.Array) -> pa.Array:
        return pa.array(classifier.log_odds(_to_feature_matrix(features)))

    join_keys = {"host_key": xxhash64("host"), "site": xxhash64("host", "path")}
    classified = doc_features.withColumns(
        {**join_keys, "log_odds": log_odds("features")}
    ).drop("features")
    scored, _ = materialize_and_clean_shuffle(
        classified.withColumn("good", 1 / (1 + exp(-F.col("log_odds")))), "scores"
    )
    with_site_stats = SkewAwareLookup(
        _site_posteriors(scored), "site", "documents"
    ).attach(scored, deterministic_salt("doc_id", "log_odds"))

    site_stats = F.col("pool")
    evidence = F.col("log_odds") - sample_log_odds
    prior = _posterior_mean(
        site_stats["good"] - F.col("good"),
        site_stats["documents"] - 1,
        site_stats["prior"],
        site_stats["strength"],
    )
    quality = F.round(prior / (prior + (1 - prior) * exp(-evidence)), 9)
    doc_quality_cols = quality.alias("quality"), (quality >= min_quality).alias("kept")
    site_quality_cols = (
        F.round(name, 9).alias(name) for name in ("host_quality", "path_quality")
    )
    return with_site_stats.select(
        "doc_id",
        "host",
        "path",
        evidence.alias("evidence"),
        *site_quality_cols,
        *doc_quality_cols,
    )
