"""Mix a corpus to target domain weights, where a document belongs to every domain in part.

With ``n`` tokens and posteriors ``p`` per document, sampling rates ``r`` are expected to give
``sum(r * n * p[d])`` tokens of domain ``d``. The rates minimise the squared distance of those
totals from their targets, each divided by the tokens that its domain has, by projected gradient
descent. A step is one aggregation that returns a number per domain; no rate leaves the executors.
Everything is a built-in function.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    lower,
    size,
    struct,
)

from tenantlake.errors import ParameterError
from tenantlake.functions.columns import quoted_col
from tenantlake.llm.domains import DomainModel, words
from tenantlake.llm.frames import get_document_texts, deduplicate_by_key, stage, uniform


@dataclass(frozen=True)
class Mixture:
    """The fitted rates, and per domain the tokens that were available, wanted and are expected.

    ``rates`` has ``doc_id``, ``n_tokens``, ``posteriors`` in the order of the domains, ``rate``,
    and ``copies``: the rate rounded up or down at random, in proportion.
    """

    rates: DataFrame
    available: dict[str, float]
    targets: dict[str, float]
    expected: dict[str, float]


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    tokens: float | None = None,
    max_rate: float = 1.0,
    tolerance: float = 1e-4,
    max_steps: int = 40,
    seed: int = 0,
) -> Mixture:
    """Fit rates from 0 to ``max_rate`` so that ``tokens`` words fall to the domains by ``weights``.

    By default ``tokens`` is the most that the scarcest domain allows. A domain without a weight
    has the target 0, and the weight of a domain without tokens is shared among the others. Targets
    that can't be met give the nearest mixture. The descent starts with all rates at 1 and ends when
    no total moves by ``tolerance`` of its domain. With nothing to steer by, the rates stay at 1.

    A null or empty text has no tokens, and a text of any length counts whole. Equal texts get
    equal rates but draws of their own. Rows without a doc_id are left out, and rows that share one
    are one document with the greatest of their texts. Other columns are ignored, and an empty
    table gives no rates.
    """
    if (
        min(weights.values(), default=-1) < 0
        or not 0 < sum(weights.values()) < math.inf
    ):
        raise ParameterError("weights must be finite, not negative, and not all zero")
    if max_rate <= 0 or (tokens or 0) < 0:
        raise ParameterError("max_rate must be positive, and tokens not negative")
    split = get_document_texts(docs).select(
        "doc_id", words(lower("text")).alias("words")
    )
    members = split.select(
        "doc_id",
        size("words").cast("long").alias("n_tokens"),
        model.posteriors(col("words")).alias("posteriors"),
    )
    members = stage(members, "memberships")
    shares = {domain: col("posteriors")[i] for i, domain in enumerate(model.domains)}

    def totals(rate: Column) -> dict[str, float]:
        drawn = members.select("posteriors", (rate * col("n_tokens")).alias("drawn"))
        sums = [
            coalesce(F.sum(col("drawn") * share), lit(0.0)) for share in shares.values()
        ]
        return (
            dict(zip(shares, drawn.agg(*sums).first(), strict=True)) if shares else {}
        )

    available = totals(lit(1.0))
    targets = _compute_token_targets(available, weights, tokens, max_rate)
    start, steps = min(1.0, float(max_rate)), []
    rate, expected = lit(start), {domain: start * n for domain, n in available.items()}
    for _ in range(max_steps if targets else 0):
        # Scaled by each document's tokens, the gradient has Lipschitz constant 1, so the full step
        # is safe. Rounding keeps the order of summation out of the result.
        excess = {
            d: round((expected[d] - targets[d]) / available[d], 9) for d in targets
        }
        steps.append([excess.get(domain, 0.0) for domain in model.domains])
        rate = _rate_after(steps, start, max_rate)
        before, expected = expected, totals(rate)
        if all(
            abs(expected[d] - before[d]) <= tolerance * available[d] for d in targets
        ):
            break

    copies = floor(col("rate") + uniform(col("doc_id"), lit(seed))).cast("int")
    rates = members.withColumn("rate", rate).withColumn("copies", copies)
    return Mixture(rates, available, targets, expected)


def sample_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Each document's row, with all its columns, as many times as the mixture has copies of it."""
    rows = deduplicate_by_key(docs, "doc_id", "text")
    packed = rows.select("doc_id", struct(*map(quoted_col, docs.columns)).alias("row"))
    drawn = packed.join(
        mixture.rates.select("doc_id", "copies").filter("copies > 0"), "doc_id"
    )
    return drawn.select(inline(array_repeat("row", col("copies"))))


def _rate_after(steps: list[list[float]], start: float, max_rate: float) -> Column:
    """A document's rate after steps with these excesses per domain, as a plan of fixed size."""

    def descend(rate: Column, excess: Column) -> Column:
        gradient = sum(col("posteriors")[i] * excess[i] for i in range(len(steps[0])))
        return least(greatest(rate - gradient, lit(0.0)), lit(float(max_rate)))

    listed = from_json(lit(json.dumps(steps)), "array<array<double>>")
    return aggregate(listed, lit(start), descend)


def _compute_token_targets(
    available: dict[str, float],
    weights: Mapping[str, float],
    tokens: float | None,
    max_rate: float,
) -> dict[str, float]:
    """The wanted tokens of the domains that have any; none if none of those has a weight."""
    present = {
        domain: weights.get(domain, 0.0) for domain, n in available.items() if n > 0
    }
    if not (total := sum(present.values())):
        return {}
    if tokens is None:
        tokens = min(
            max_rate * available[d] * total / w for d, w in present.items() if w
        )
    return {domain: tokens * weight / total for domain, weight in present.items()}
