"""Tests for the Feistel permutation and for format-preserving, reversible pseudonymisation.

All numbers, addresses, credentials and secrets here are synthetic test data.
"""

from __future__ import annotations

import ipaddress
import random
import re
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tenantlake.errors import ParameterError
from tenantlake.llm.feistel import feistel_permute
from tenantlake.llm.pseudonyms import pseudonymise
from tests.building import make_df
from tests.comparing import explain_plan, sorted_rows
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    random_text,
    with_clashing_columns,
)

SECRET = "made up for the test"
PII_VALUES = {
    "card": ["4111111111111111", "4111-1111-1111-1111", "3782 822463 10005"],
    "ssn": ["123-45-6789", "667-01-0001", "899-99-9999"],
    "date": ["2024-02-29", "29.02.2024", "02/29/2024", "1900-01-01", "2099-12-31"],
    "ip": ["192.0.2.255", "0.0.0.0"],
    "phone": [
        "+1 (202) 555-0143",
        "202-555-0143",
        "1-202-555-0143",
        "+44 20 7946 0958",
    ],
    "email": ["Zoë.Doe+7@mail.example.com"],
    "secret": [
        'token = "0123456789abcdef0123"',
        "PASSWORD=made_up_42",
        "AKIA" + "X7" * 8,
    ],
}
INVALID_PII_VALUES = [
    "4111111111111112",
    "666-45-6789",
    "2023-02-29",
    "256.1.1.1",
    "1.2.3.4.5",
    "v2.0",
    "555",
]


def pseudonymize_texts(spark, texts, secret=SECRET, **options):
    rows_by_id = collect_by_id(
        pseudonymise(make_documents(spark, enumerate(texts)), secret, **options)
    )
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


def digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    weighted_digits = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(digits(number)[::-1])
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


@pytest.fixture(scope="module")
def aliases(spark):
    pairs = [(kind, value) for kind, values in PII_VALUES.items() for value in values]
    rows = pseudonymize_texts(spark, [f"See ({value})." for _, value in pairs])
    assert [row.pii_kinds for row in rows] == [[kind] for kind, _ in pairs]
    return {
        kind: [r.text[5:-2] for r in rows if r.pii_kinds == [kind]]
        for kind in PII_VALUES
    }


def test_feistel_permutes_entire_domain(spark):
    radices = [3, 7, 10]
    domain = [list(point) for point in product(*map(range, radices))]
    permuted_col = feistel_permute(col("x"), lit(radices), lit("tweak"), SECRET)
    outputs = [
        row[0]
        for row in make_df(spark, "x array<int>", zip(domain))
        .select(permuted_col)
        .collect()
    ]
    assert sorted(outputs) == domain
    assert sum(a == b for a, b in zip(outputs, domain)) < 8


def test_pseudonyms_differ_from_originals_and_preserve_format(aliases):
    assert not {v for values in PII_VALUES.values() for v in values} & {
        a for k in PII_VALUES for a in aliases[k]
    }
    assert all(map(passes_luhn, aliases["card"])) and all(
        map(ipaddress.ip_address, aliases["ip"])
    )
    for kind in PII_VALUES.keys() - {"ip"}:
        formats = [
            re.sub(r"\w", "x", value) for value in PII_VALUES[kind] + aliases[kind]
        ]
        assert formats[: len(formats) // 2] == formats[len(formats) // 2 :]
    assert re.fullmatch('token = "[0-9a-f]+"', aliases["secret"][0])


def test_pseudonyms_are_consistent_across_formats(aliases):
    day = date.fromisoformat(aliases["date"][0])
    assert aliases["date"][1:3] == [f"{day:%d.%m.%Y}", f"{day:%m/%d/%Y}"]
    assert aliases["card"][0] == digits(aliases["card"][1])
    assert len({digits(phone)[-10:] for phone in aliases["phone"][:3]}) == 1


def test_inverse_restores_text_only_with_correct_secret(spark):
    rng = random.Random(1)
    values = [
        value for kind_values in PII_VALUES.values() for value in kind_values
    ] + INVALID_PII_VALUES
    values += [str(rng.randrange(10**15, 10**16)) for _ in range(100)]
    values += [
        f"{rng.randint(1, 899):03}-{rng.randint(1, 99):02}-1234" for _ in range(50)
    ]
    values += [str(date.fromordinal(rng.randint(693_600, 766_000))) for _ in range(50)]
    texts = [f" {random_text(rng, 2)} ".join(rng.sample(values, 12)) for _ in range(60)]
    pseudonymised = [row.text for row in pseudonymize_texts(spark, texts)]
    assert [
        row.text for row in pseudonymize_texts(spark, pseudonymised, inverse=True)
    ] == texts
    assert not {
        row.text
        for row in pseudonymize_texts(spark, pseudonymised, "another", inverse=True)
    } & set(texts)


def test_detects_adjacent_pii_values(spark, aliases):
    kinds = ["phone", "card", "card", "phone", "ip", "email", "date", "ssn"]
    (row,) = pseudonymize_texts(
        spark, [" ".join(PII_VALUES[kind][0] for kind in kinds)]
    )
    assert (row.text, row.pii_kinds) == (
        " ".join(aliases[kind][0] for kind in kinds),
        kinds,
    )


def test_handles_edge_case_rows_and_ignores_invalid_values(spark, aliases):
    filler = "a" * 200_000 + " 7" * 50_000 + " " + "9" * 100_000
    ssn = PII_VALUES["ssn"][0]
    non_pii_rows = [(1, None), (2, ""), (3, ", ".join(INVALID_PII_VALUES))]
    docs_df = with_clashing_columns(
        make_documents(spark, [*non_pii_rows, *[(None, f"{filler} {ssn}")] * 2])
    )
    result_df = pseudonymise(docs_df, SECRET)
    assert result_df.columns == docs_df.columns
    assert sorted_rows(result_df, "doc_id", "text", "pii_kinds") == [
        *[(None, f"{filler} {aliases['ssn'][0]}", ["ssn"])] * 2,
        *((*row, []) for row in non_pii_rows),
    ]
    assert not re.search("Python|Exchange", explain_plan(result_df))


def test_accepts_empty_input_and_rejects_invalid_parameters(spark):
    assert pseudonymise(make_documents(spark, {}), SECRET, kinds=["ip"]).collect() == []
    for secret, kinds in (("", ["ip"]), (SECRET, ["ip", "shoe size"])):
        with pytest.raises(ParameterError):
            pseudonymise(make_documents(spark, {}), secret, kinds)
