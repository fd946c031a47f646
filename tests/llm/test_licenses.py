"""Tests for license scanning against a brute-force search. All documents are synthetic."""

import random
import re

import pytest

from candlemill.llm import licenses
from candlemill.llm.license_templates import MENTION_TEMPLATES, TEMPLATES, Template
from tests.llm.corpus import make_documents, generate_text, with_clashing_columns


def collect_license_matches(spark, texts, index=None) -> list[list]:
    rows = licenses.scan_licenses(
        with_clashing_columns(make_documents(spark, texts)), index
    ).collect()
    return [row.matches for row in sorted(rows)]


def test_mention_offsets_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = (
        "GNU general Public license LICENSE apache cc BY mit élicense x".split()
    )
    texts = [
        "".join(rng.choice(vocabulary) + rng.choice(" -_\n") for _ in range(300))
        for _ in range(40)
    ]
    texts += [
        None,
        "",
        "cc",
        "General Public License",
        "GNU General Public License",
        "cc by cc by",
        "mit\xa0license",
    ]

    def brute_force_mentions(text):
        words = re.findall(
            licenses.WORD_PATTERN, (text or "").encode().lower().decode()
        )
        phrases = {
            mention.label: mention.wording.strip("[]").lower().split()
            for mention in MENTION_TEMPLATES
        }
        return [
            (offset, label)
            for offset in range(len(words))
            for label, phrase in phrases.items()
            if words[offset:][: len(phrase)] == phrase
        ]

    actual = [
        [(match.start, match.label) for match in matches if match.mention]
        for matches in collect_license_matches(spark, texts)
    ]
    assert actual == list(map(brute_force_mentions, texts))


def test_every_template_matches_its_own_text(spark):
    texts = [
        f"{generate_text(n)} {template.wording.upper()} {generate_text(-n)}"
        for n, template in enumerate(TEMPLATES)
    ]
    for template, matches in zip(TEMPLATES, collect_license_matches(spark, texts)):
        score = licenses.MENTION_SCORE if template.mention else 1.0
        assert (template.label, score) in {
            (match.label, match.score) for match in matches
        }


def test_notice_matching_allows_rewording_but_requires_nearby_key_phrases(spark):
    exact, reworded, missing_phrase, distant_phrases, low_coverage = (
        collect_license_matches(
            spark,
            [
                "This is free and unencumbered software released into the public domain.",
                "It is free and unencumbered software, hereby and for good released into the public domain.",
                "This is free and unencumbered software released into the domain public.",
                f"This is free and unencumbered software released into the {generate_text(1, 50)} public domain.",
                "Permission is hereby granted, free of charge: deal in the software without restriction.",
            ],
        )
    )
    assert [match.label for match in exact + reworded] == ["unlicense"] * 2
    assert licenses.MIN_COVERAGE <= reworded[0].score < exact[0].score == 1
    assert missing_phrase == distant_phrases == low_coverage == []


def test_index_builds_postings_for_high_idf_words(spark):
    template = Template("own", "[the odd common licence] applies")
    idf = licenses.compute_idf(
        make_documents(spark, ["the common", "the licence", "the common", None]),
        [template],
    )
    index = licenses.build_index(idf, [template])
    assert [list(postings) for postings in index.postings] == [
        ["odd"],
        ["licence"],
        ["common"],
    ]
    exact, partial = collect_license_matches(
        spark, ["The odd common licence applies", "an odd common licence"], index
    )
    assert (len(exact), len(partial)) == (1, 0)
    with pytest.raises(ValueError, match="key phrases"):
        licenses.build_index(idf, [Template("own", "the odd licence")])


def test_scans_long_text_without_truncation(spark):
    (matches,) = collect_license_matches(spark, ["mit license " * 60_000 + "cc by"])
    assert len(matches) == 60_001
    assert (matches[-1].label, matches[-1].start) == ("cc-by", 120_000)
