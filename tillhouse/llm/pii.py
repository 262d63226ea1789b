"""PII detection with weak supervision. Text is processed using only built-in Spark functions."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    exp,
    floor,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    map_from_arrays,
    posexplode,
    regexp_count,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    try_element_at,
    upper,
    when,
)

from tillhouse.llm.corpus import empty_if_null, prepare_texts, work_table
from tillhouse.llm.pii_labelers import (
    DETECTORS,
    KINDS,
    PRIOR_RELIABILITIES,
    SpanDetector,
    dispatch_by_detector,
    labeler_votes,
)
from tillhouse.llm.weak_supervision import (
    estimate_reliabilities,
    fit_logistic,
    soft_labels,
)
from tillhouse.operators.frames import alias_columns

CONTEXT_CHARS = 40
# Classifier features in addition to the labeler votes. Each has at most four values.
SHAPE_FEATURES = ("length", "digit_share", "lead_in")
# Soft label for a candidate with no positive votes.
NO_EVIDENCE_PROBABILITY = 0.02


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression per span kind, with the labeler reliabilities used to train it."""

    reliabilities: dict[str, dict[str, float]]
    """Keyed by kind, then by labeler."""
    weights: dict[str, dict[str, float]]
    """Keyed by feature, then by kind and feature value, e.g. ``phone=1``."""

    def probability(self) -> Column:
        """Return the probability that a row from :func:`find_candidate_spans` is PII."""
        logit = lit(0.0)
        for feature, weights in self.weights.items():
            weight_map = map_from_arrays(
                lit(list(weights)), lit(list(weights.values()))
            )
            weight = try_element_at(weight_map, concat_ws("=", "kind", feature))
            logit += coalesce(weight, lit(0.0))
        return 1 / (1 + exp(-logit))


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return each document's PII ``spans``, sorted by start offset and then in ``KINDS`` order.

    Each span has ``kind``, ``start`` and ``end`` (code points, end exclusive), ``probability`` and
    ``is_base``. Patterns generate candidate spans, and regex, gazetteer and context labelers vote
    on them. Expectation-maximisation estimates each labeler's reliability on this corpus, and a
    span classifier is trained on the resulting soft labels. Base spans (e-mail addresses, IP
    addresses, card numbers and international phone numbers that pass validation) are always kept.
    Other spans need a probability above ``threshold`` and must not be nested in another span.

    Null or empty text has no spans. Rows with a null id are dropped, duplicate ids count once,
    extra columns are ignored, and empty input returns no rows.
    """
    corpus = prepare_texts(docs)
    candidates = work_table(find_candidate_spans(corpus))
    scored = candidates.withColumn(
        "probability", fit_span_classifier(candidates).probability()
    )
    accepted = scored.filter(col("is_base") | (col("probability") > threshold))
    span_window = Window.partitionBy("doc_id").orderBy("start", desc("end"), "finder")
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = accepted.withColumn(
        "is_inside", coalesce(max_previous_end >= col("end"), lit(False))
    )
    span = struct("kind", "start", "end", "probability", "is_base").alias("span")
    sortable_span = struct("start", array_position(lit(list(KINDS)), col("kind")), span)
    by_doc = flagged.filter("is_base OR NOT is_inside").groupBy("doc_id")
    spans = by_doc.agg(sort_array(collect_list(sortable_span))["span"].alias("spans"))
    return corpus.join(spans, "doc_id", "left").select("doc_id", empty_if_null("spans"))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a ``[KIND]`` placeholder, merging overlapping spans."""

    def mask_span(acc: Column, span: Column) -> Column:
        gap = substr(text, acc["at"] + 1, span["start"] - acc["at"])
        masked = concat(acc["text"], gap, lit("["), upper(span["kind"]), lit("]"))
        updated_text = when(span["start"] >= acc["at"], masked).otherwise(acc["text"])
        return struct(
            updated_text.alias("text"), greatest(acc["at"], span["end"]).alias("at")
        )

    def append_remaining_text(acc: Column) -> Column:
        return concat(acc["text"], substr(text, acc["at"] + 1))

    initial = struct(lit("").alias("text"), lit(0).cast("bigint").alias("at"))
    return aggregate(spans, initial, mask_span, append_remaining_text)


def find_candidate_spans(corpus: DataFrame) -> DataFrame:
    """Return every detector match with its offsets, labeler votes and shape features."""
    value, before = col("value"), col("before")
    shape_features = {
        "length": least(floor(length(value) / 10), lit(3)),
        "digit_share": floor(3 * regexp_count(value, lit("[0-9]")) / length(value)),
        "lead_in": before.rlike(r"""[:=]\s*["']?\z""").cast("int"),
    }
    with_features = _find_pattern_matches(corpus).select(
        "doc_id",
        "finder",
        "number",
        length(value).alias("size"),
        "gap_size",
        *alias_columns(labeler_votes()),
        *alias_columns(shape_features),
    )
    match_window = Window.partitionBy("doc_id", "finder").orderBy("number")
    with_offsets = with_features.withColumn(
        "end", F.sum(col("gap_size") + col("size")).over(match_window)
    )
    is_base = dispatch_by_detector(lambda detector: lit(detector.is_base)) & (
        col("format") == 1
    )
    return with_offsets.select(
        "doc_id",
        "finder",
        dispatch_by_detector(lambda detector: lit(detector.kind)).alias("kind"),
        (col("end") - col("size")).alias("start"),
        "end",
        is_base.alias("is_base"),
        *PRIOR_RELIABILITIES,
        *SHAPE_FEATURES,
    )


def fit_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Train a span classifier on all rows from :func:`find_candidate_spans`.

    Only the candidate count for each combination of kind, votes and shape features is collected to
    the driver. There are fewer than 60,000 combinations, regardless of corpus size.
    """
    features = [*PRIOR_RELIABILITIES, *SHAPE_FEATURES]
    feature_counts = sorted(candidates.groupBy("kind", *features).count().collect())
    reliabilities, weights = {}, {}
    for kind, rows in groupby(feature_counts, key=lambda row: row["kind"]):
        matrix = np.array([row[1:] for row in rows])
        votes = matrix[:, : len(PRIOR_RELIABILITIES)]
        counts = matrix[:, -1]
        estimates = estimate_reliabilities(
            votes, counts, np.array(list(PRIOR_RELIABILITIES.values()))
        )
        reliabilities[kind] = dict(
            zip(PRIOR_RELIABILITIES, estimates.tolist(), strict=True)
        )
        labels = np.where(
            (votes > 0).any(axis=1),
            soft_labels(votes, estimates),
            NO_EVIDENCE_PROBABILITY,
        )
        levels = [
            (i, value)
            for i in range(len(features))
            for value in np.unique(matrix[:, i])
        ]
        one_hot = np.column_stack(
            [matrix[:, i] == value for i, value in levels]
        ).astype(float)
        for (i, value), weight in zip(
            levels, fit_logistic(one_hot, labels, counts), strict=True
        ):
            weights.setdefault(features[i], {})[f"{kind}={value}"] = float(weight)
    return SpanClassifier(reliabilities, weights)


def _find_pattern_matches(corpus: DataFrame) -> DataFrame:
    """Return each detector's matches, indexed by ``number``, with context and preceding gap size.

    Spark's regex extraction does not return offsets. Splitting on the same pattern gives the gaps
    between matches, so offsets can be derived from a running sum of gap and match lengths.
    """
    prefilters = list(dict.fromkeys(detector.needs for detector in DETECTORS))
    flagged = corpus.withColumn(
        "has", array(*(col("text").rlike(pattern) for pattern in prefilters))
    )

    def extract_matches(detector: SpanDetector) -> Column:
        values = regexp_extract_all("text", lit(detector.pattern), 0)
        return when(col("has")[prefilters.index(detector.needs)], values)

    match_arrays = posexplode(array(*map(extract_matches, DETECTORS)))
    by_detector = flagged.select(
        "doc_id", "text", match_arrays.alias("finder", "values")
    )
    gaps = dispatch_by_detector(lambda detector: split("text", detector.pattern))
    with_gaps = by_detector.filter(size("values") > 0).withColumn("gaps", gaps)
    with_gaps = with_gaps.withColumn("next", F.slice("gaps", 2, size("values")))
    indexed_match = posexplode(arrays_zip("values", "gaps", "next")).alias(
        "number", "match"
    )
    matches = with_gaps.select("doc_id", "finder", indexed_match).filter(
        isnotnull("match.values")
    )
    return matches.select(
        "doc_id",
        "finder",
        "number",
        col("match.values").alias("value"),
        length("match.gaps").alias("gap_size"),
        right("match.gaps", lit(CONTEXT_CHARS)).alias("before"),
        left("match.next", lit(CONTEXT_CHARS)).alias("after"),
    )
