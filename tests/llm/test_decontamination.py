"""Test benchmark contamination detection against a brute-force word n-gram lookup."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tenantlake.llm.decontamination import drop_contaminated, find_contamination
from tests.building import make_df
from tests.comparing import explain_plan, sorted_rows
from tests.llm.corpus import make_documents, random_text, with_clashing_columns

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(texts, items):
    """Yield each text's word count, matched word positions and matching benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    for words in map(split_words, texts):
        matched_positions, matched_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids
        yield len(words), sorted(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


@pytest.mark.parametrize("automaton_bytes", [4_000_000, 1500])
def test_edge_cases_match_brute_force_in_single_or_multiple_passes(
    spark, automaton_bytes
):
    rng = random.Random(1)
    de_item = random_text(rng, 25, "de")
    en_item = random_text(rng, 12)
    items = [
        (9, de_item),
        (10, de_item[40:]),
        (9, de_item),
        (2, en_item),
        (3, "Tea, tea"),
        (4, "?!"),
    ]
    items += [(5, None), (None, "Unnamed 1"), (6, "Äpfel")]
    texts = [
        None,
        "",
        en_item.upper().replace(" ", " -\n"),
        " ".join(en_item.split()[:9]),
    ]
    texts += [
        f"{random_text(rng, 50_000)} {de_item}",
        f"x{en_item}x",
        "tea_tea tea steam tea",
        "unnamed 1",
    ]
    texts += [f"{de_item[:150]} ÄPFEL äpfel {en_item}"] * 2
    docs = with_clashing_columns(
        make_documents(spark, [(None, text) for text in texts])
    )
    result_df = find_contamination(
        docs, make_df(spark, ITEMS_SCHEMA, items), automaton_bytes=automaton_bytes
    )
    rows = result_df.select("text", "contamination.*").collect()
    assert len(rows) == len(texts)
    for row, expected in zip(rows, brute_force([row.text for row in rows], items)):
        matched_positions = [
            i for span in row.spans for i in range(span.first_word, span.end_word)
        ]
        assert (row.n_words, matched_positions, row.item_ids) == expected


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark = make_df(
        spark, "item_id string, q string, a string", [("x", "who is é", "no one")]
    )
    text = "🔩 Ask: WHO... is\té?  Then -- No,  one!"
    result_df = find_contamination(
        make_documents(spark, {1: text}), benchmark, text_columns=["q", "a"]
    )
    spans = result_df.first().contamination.spans
    assert [text[span.start : span.end] for span in spans] == [
        "WHO... is\té",
        "No,  one",
    ]
    assert "Exchange" not in explain_plan(result_df)


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_inputs(spark):
    docs = with_clashing_columns(
        make_documents(spark, {1: "a leak", 2: "clean", 3: None})
    )
    benchmark = make_df(spark, ITEMS_SCHEMA, [(1, "leak")])
    assert sorted_rows(drop_contaminated(docs, benchmark)) == sorted_rows(
        docs.filter("doc_id > 1")
    )
    assert drop_contaminated(docs, make_df(spark, ITEMS_SCHEMA, [])).count() == 3
    assert drop_contaminated(make_documents(spark, {}), benchmark).count() == 0
