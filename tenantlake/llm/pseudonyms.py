"""Replace personal data by keyed pseudonyms of the same format, with built-in functions only.

A value's pseudonym depends on nothing but the value and the secret. So equal values stay linked
across documents and runs, different values stay different, and no table or shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    split,
    transform,
    when,
)

from tenantlake.errors import ParameterError
from tenantlake.functions.columns import first_matching_label
from tenantlake.llm import feistel
from tenantlake.llm.frames import let
from tenantlake.llm.pii_formats import PII_FORMATS, PiiFormat, interleave

PII_KINDS = tuple(each.kind for each in PII_FORMATS)

# Every format holds one of these, and most texts hold none.
_PREFILTER_PATTERN = r"[\d@]|AKIA"


def pseudonymise(
    docs: DataFrame,
    secret: str,
    kinds: Sequence[str] = PII_KINDS,
    inverse: bool = False,
) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``pii_kinds``: the kind of each replaced value.

    Card numbers stay Luhn-valid, social security numbers and IP addresses stay in their ranges,
    and dates stay real days. Phone numbers, mail addresses and credentials keep their layout, and
    letters outside Latin-1 stay as they are. What fails validation is left alone. With ``inverse``,
    the holder of the secret gets the original values back. A digest of the secret, which serves
    as well as the secret itself, is part of the query plan, so guard plans and event logs.

    A null text stays null and has no kinds, and a text of any length is searched whole. Each row
    is treated by itself, so ids may be null or repeated. A column named ``pii_kinds`` is replaced,
    all others are kept, and an empty table gives no rows.
    """
    formats = [each for each in PII_FORMATS if each.kind in kinds]
    if not secret or not formats or len(formats) != len(set(kinds)):
        raise ParameterError(f"pseudonyms need a secret, and kinds out of {PII_KINDS}")
    pattern = "|".join(f"(?:{each.pattern})" for each in formats)

    def kind_of(value: Column) -> Column:
        return first_matching_label(
            {
                f.kind: value.rlike(f"^(?:{f.pattern})$") & f.is_valid(value)
                for f in formats
            }
        )

    def pseudonym(value: Column, kind: Column) -> Column:
        def by_kind(case: Callable[[PiiFormat], Column]) -> Column:
            return coalesce(*(when(kind == each.kind, case(each)) for each in formats))

        symbols = let(
            by_kind(lambda each: each.read(value)),
            lambda digits: feistel.feistel_permute(
                digits.symbol, digits.radix, kind, secret, inverse
            ),
        )
        written = let(symbols, lambda new: by_kind(lambda each: each.write(value, new)))
        return coalesce(written, value)

    text = col("text")
    found = regexp_extract_all(text, lit(pattern), 0)
    values = transform(
        found, lambda x: let(kind_of(x), lambda kind: pseudonym(x, kind))
    )
    replaced = interleave(split(text, pattern), values)
    found_kinds = array_compact(transform(found, kind_of))
    return docs.withColumns(
        {
            "text": when(text.rlike(_PREFILTER_PATTERN), replaced).otherwise(text),
            "pii_kinds": when(text.rlike(_PREFILTER_PATTERN), found_kinds).otherwise(
                array()
            ),
        }
    )
