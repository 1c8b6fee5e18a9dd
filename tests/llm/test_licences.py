"""Tests that licences are detected at any position and that length bounds drop no matches."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peerlens.llm import jobs
from peerlens.llm.licence_templates import Template, load_templates, standard_templates
from peerlens.llm.licences import LicenceMatcher, scan_licences
from tests.llm.support import prose, read_sample_texts, create_table_df
from tests.support import collect_by_key

MATCHER = LicenceMatcher(standard_templates(), 0.85)


def dice(left: list[str], right: list[str]) -> float:
    left_bigrams = Counter(pairwise(left))
    right_bigrams = Counter(pairwise(right))
    return (
        2
        * (left_bigrams & right_bigrams).total()
        / (left_bigrams.total() + right_bigrams.total())
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from("abc"), max_size=25),
    st.lists(st.sampled_from("abc"), min_size=2, max_size=8),
    st.sampled_from([0.5, 0.8, 1.0]),
)
def test_template_matches_iff_any_passage_meets_threshold(
    words, template_words, threshold
):
    text = " ".join(words)
    matches = LicenceMatcher(
        [Template("X", "unknown", " ".join(template_words))], threshold
    ).find(text)
    passages = (
        words[first : last + 1] for first, last in combinations(range(len(words)), 2)
    )
    assert bool(matches) == any(
        dice(passage, template_words) >= threshold for passage in passages
    )
    for *_, score, start, end in matches:
        assert score == pytest.approx(dice(text[start:end].split(), template_words))


def test_every_template_matches_itself_when_embedded_in_prose():
    for template in standard_templates():
        matches = MATCHER.find(f"{prose(1)} {template.text} {prose(2)}")
        assert [match[:3] for match in matches] == [
            (template.licence, template.category, 1.0)
        ]


@pytest.mark.parametrize(
    ("text", "licences"),
    [
        ("// LICENCED under the\n// mit  licence!", ["MIT"]),
        ("It is available under the MIT License.", ["MIT"]),
        ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
        ("SPDX-License-Identifier: LGPL-2.1", ["LGPL-2.1"]),
        ("Released under the GNU General Public License.", ["GPL"]),
        ("Licensed under the Foo License. She studied at MIT. All rights.", []),
    ],
)
def test_matches_notice_variants_and_ignores_mentions(text, licences):
    assert [match[0] for match in MATCHER.find(text)] == licences


def test_edited_licence_text_matches_as_single_span():
    mit_text = max(
        (t.text for t in standard_templates() if t.licence == "MIT"), key=len
    )
    edited = (
        mit_text.replace("any person", "anybody at all").replace("merge, ", "").strip()
    )
    [(licence, _, score, start, end)] = MATCHER.find(f"İİ 😀 {edited} {prose(3)}")
    assert (licence, start, end) == ("MIT", 5, 4 + len(edited)) and 0.9 < score < 1


def test_most_restrictive_licence_takes_precedence(spark):
    text = f"Released under the MIT License. {prose(4, 50_000)} All rights reserved."
    row = scan_licences(create_table_df(spark, [(1, text)])).first()
    assert [match.licence for match in row.matches] == ["MIT", "All-Rights-Reserved"]
    assert row[:4] == (1, "All-Rights-Reserved", "proprietary", 1.0)


def test_loads_templates_from_directory(spark, tmp_path):
    # A fictional licence.
    (tmp_path / "Tea-1.0.txt").write_text(
        "Do as you like, but offer the author some tea."
    )
    docs = create_table_df(
        spark, [(1, "do as you like but offer the author some tea"), (2, None)]
    )
    result = scan_licences(docs, load_templates(str(tmp_path)))
    assert collect_by_key(result, "doc_id", "licence") == {1: "Tea-1.0", 2: None}


def test_job_detects_expected_licences_in_sample(spark, sample_dir):
    licence_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    texts = read_sample_texts(sample_dir)
    rows = jobs.licence_scan(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.matches for row in rows)
    for row in rows:
        expected = {
            licence
            for phrase, licence in licence_by_phrase.items()
            if phrase in texts[row.doc_id]
        }
        assert {match.licence for match in row.matches} == expected
