"""A naive Bayes classifier of documents into domains, trained and applied with built-in functions.

Its features are the *marker* words that a text holds, and for each domain whether the text holds
none of that domain's markers. Markers are chosen by chi-square, so the model is a few hundred
numbers that go into the plan as literals.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat,
    create_map,
    desc,
    exp,
    explode,
    length,
    lit,
    lower,
    row_number,
    split,
    transform,
    try_divide,
    when,
)

from tenantlake.errors import ParameterError
from tenantlake.llm.frames import let, stage, uniform

MAX_DOMAINS = 64
MAX_MARKER_CHARACTERS = 40

# Chance alone gives a larger chi-square for one word in 100,000.
_SIGNIFICANCE_THRESHOLD = 19.5


def words(text: Column) -> Column:
    """The words between ASCII white space; a null text has none."""
    return array_remove(split(coalesce(text, lit("")), r"\s"), "")


@dataclass(frozen=True)
class DomainModel:
    """Per domain its markers and log prior, and per feature its log likelihood in each domain."""

    markers: dict[str, list[str]]
    log_priors: list[float]
    log_likelihoods: dict[str, list[float]]

    @property
    def domains(self) -> list[str]:
        """The domains in the order of the posteriors."""
        return list(self.markers)

    def posteriors(self, lower_words: Column) -> Column:
        """The probability of each domain, given a text's words in lower case."""
        names = _string_array_lit(list(self.log_likelihoods))
        flat = _string_array_lit(
            [repr(x) for row in self.log_likelihoods.values() for x in row]
        )
        table = flat.cast("array<double>")
        width = len(self.markers)

        def add(scores: Column, row: Column) -> Column:
            return transform(scores, lambda score, i: score + table[row * width + i])

        def softmax(scores: Column) -> Column:
            odds = transform(scores, lambda score: exp(score - array_max(scores)))
            total = aggregate(odds, lit(0.0), lambda a, b: a + b)
            return let(total, lambda whole: transform(odds, lambda each: each / whole))

        features = _extract_features(lower_words, self.markers)
        rows = transform(
            features, lambda name: array_position(names, name).cast("int") - 1
        )
        return let(
            aggregate(rows, lit(self.log_priors).cast("array<double>"), add), softmax
        )


def train_domain_model(
    docs: DataFrame, labels: DataFrame, sample_documents: int = 6000, markers: int = 48
) -> DomainModel:
    """Learn from the whole texts of at most ``sample_documents`` rows of ``labels``.

    ``labels`` has ``doc_id`` and ``domain``. Rows with a null in either or without a document are
    ignored, and repeats count once. Each domain has an equal share of the sample and up to
    ``markers`` words, ties going to the smaller word; its prior comes from all its labels. Without
    labels the model has no domains.
    """
    labels = labels.select("doc_id", col("domain").cast("string")).dropna().distinct()
    labels = stage(
        labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "domain-labels"
    )
    sizes = dict(sorted(labels.groupBy("domain").count().take(MAX_DOMAINS + 1)))
    if len(sizes) > (most := min(MAX_DOMAINS, sample_documents)):
        raise ParameterError(f"the labels name more than {most} domains")
    if not sizes:
        return DomainModel({}, [], {})

    quota = sample_documents // len(sizes)
    sampled = {domain: min(quota, n) for domain, n in sizes.items()}
    draw = uniform(col("doc_id"), lit("domain"))
    rank = row_number().over(Window.partitionBy("domain").orderBy(draw, "doc_id"))
    thinned = labels.filter(draw * _lookup_by_domain(sizes) < 2 * quota + 20)
    chosen = thinned.withColumn("rank", rank).filter(col("rank") <= quota)
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(chosen), "doc_id")
        .groupBy("doc_id", "domain")
        .agg(array_distinct(words(lower(F.max("text")))).alias("words"))
    )
    sample = stage(sample, "domain-sample")

    found = _select_markers(sample, sampled, markers)
    features = sample.select(
        "domain", explode(_extract_features(col("words"), found)).alias("name")
    )
    tallies = features.groupBy("domain", "name").count().collect()
    counts = Counter({(domain, name): n for domain, name, n in tallies})
    names = sorted({word for own in found.values() for word in own})
    names += [_no_marker_feature(i) for i in range(len(sizes))]
    return DomainModel(
        found,
        [math.log(n / sum(sizes.values())) for n in sizes.values()],
        {
            f: [math.log((counts[d, f] + 0.5) / (n + 1)) for d, n in sampled.items()]
            for f in names
        },
    )


def _select_markers(
    sample: DataFrame, sampled: dict[str, int], limit: int
) -> dict[str, list[str]]:
    """Per domain, the words whose presence points to it most clearly."""
    present = sample.select("domain", explode("words").alias("word"))
    short = present.filter(length("word") <= MAX_MARKER_CHARACTERS)
    counts = short.groupBy("word", "domain").count()
    total = float(sum(sampled.values()))
    size = _lookup_by_domain(sampled)
    anywhere = F.sum("count").over(Window.partitionBy("word"))
    excess = col("count") * total - anywhere * size
    spread = (total - anywhere) * anywhere * size * (total - size)
    chi_square = try_divide(total * excess * F.abs(excess), spread).alias("chi_square")
    scored = counts.select("domain", "word", chi_square).filter(
        col("chi_square") > _SIGNIFICANCE_THRESHOLD
    )
    rank = row_number().over(
        Window.partitionBy("domain").orderBy(desc("chi_square"), "word")
    )
    best = scored.withColumn("rank", rank).filter(col("rank") <= limit).collect()
    return {
        name: sorted(row.word for row in best if row.domain == name) for name in sampled
    }


def _extract_features(lower_words: Column, markers: dict[str, list[str]]) -> Column:
    def with_absences(found: Column) -> Column:
        absences = (
            when(~arrays_overlap(found, _string_array_lit(own)), _no_marker_feature(i))
            for i, own in enumerate(markers.values())
        )
        return concat(found, array_compact(array(*absences)))

    known = _string_array_lit([word for own in markers.values() for word in own])
    return let(array_intersect(lower_words, known), with_absences)


def _no_marker_feature(number: int) -> str:
    """The name of a domain's feature for no marker. It has spaces, so it can't be a word."""
    return f"no marker {number}"


def _string_array_lit(values: list[str]) -> Column:
    """A literal array of texts without line breaks, made in one call however many they are."""
    return array_remove(split(lit("\n".join(values)), "\n"), "")


def _lookup_by_domain(values: dict[str, int]) -> Column:
    return create_map(*(lit(x) for pair in values.items() for x in pair))[col("domain")]
