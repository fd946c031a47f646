"""License detection using a positional inverted index of rare words. Everything runs in the JVM.

Template words are weighted by their inverse document frequency (IDF) in the corpus. The index stores
the rarest words of each template with their offsets. Looking up a document's words yields a candidate
start position per posting, and the positions shared by all postings of a template are verified: the
required key phrases must be present, with enough of the other template words nearby. The indexed
words belong to a key phrase, so the index introduces no false negatives.

Only A to Z are lowercased; words are runs of letters, digits and non-ASCII characters. Null text is
treated as empty. Each row is scanned independently, regardless of its id, and only word counts are
shuffled. Empty input produces an empty result, and extra columns are never read.
"""

import json
import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.columns import ascii_lower, index_range, let, text_or_empty
from candlemill.llm.license_templates import TEMPLATES, Template

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
INDEXED_WORDS_PER_TEMPLATE = 3
# Extra words a license statement may have beyond its template, on either side of the indexed phrase.
SLACK_WORDS = 6
MIN_COVERAGE = 0.6
MENTION_SCORE = 0.5

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_CHECKS_SCHEMA = (
    "array<struct<label: string, mention: boolean, indexed_phrase: array<string>, key_phrases: array<string>, "
    "before: int, after: int, shares: array<struct<word: string, share: double>>>>"
)


def _tokenize_string(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _tokenize_column(text: Column) -> Column:
    return F.regexp_extract_all(
        ascii_lower(text_or_empty(text)), F.lit(WORD_PATTERN), 0
    )


def _typed_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def compute_idf(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> dict[str, float]:
    """Compute the smoothed inverse document frequency of each template word across all documents."""
    vocabulary = sorted(
        {word for template in templates for word in _tokenize_string(template.wording)}
    )
    matched_words = F.array_intersect(
        _tokenize_column(F.col("text")), _typed_literal(vocabulary, "array<string>")
    )
    # Append an empty-string sentinel to every document to get the total document count in the same pass.
    occurrences_df = documents.select(
        F.explode(F.array_append(matched_words, "")).alias("word")
    )
    counts = dict(occurrences_df.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


@dataclass(frozen=True)
class LicenseIndex:
    """Positional inverted index of license templates.

    ``postings[n]`` maps a word to the templates in which it is the n-th rarest indexed word, and
    ``checks`` holds each template's verification criteria. The index size depends on the templates
    rather than the corpus, so it is embedded in the query plan as literals.
    """

    postings: list[dict[str, list[dict]]]
    checks: list[dict]


def build_index(
    idf: Mapping[str, float], templates: Sequence[Template] = TEMPLATES
) -> LicenseIndex:
    """Index each template by the rarest words of its key phrase with the highest total IDF; earlier words win ties."""
    index = LicenseIndex([{} for _ in range(INDEXED_WORDS_PER_TEMPLATE)], [])
    for template_id, template in enumerate(templates):
        words = _tokenize_string(template.wording)
        phrases = {
            len(_tokenize_string(template.wording[: match.start()])): _tokenize_string(
                match[1]
            )
            for match in re.finditer(r"\[(.*?)\]", template.wording)
        }
        if not phrases or not all(phrases.values()):
            raise ValueError(
                f"The template for {template.label} needs key phrases with words in brackets"
            )
        start, indexed_phrase = max(
            phrases.items(), key=lambda item: sum(idf[word] for word in item[1])
        )
        rarest_first = sorted(enumerate(indexed_phrase), key=lambda item: -idf[item[1]])
        for rank, postings in enumerate(index.postings):
            offset, word = rarest_first[min(rank, len(indexed_phrase) - 1)]
            postings.setdefault(word, []).append(
                {"template": template_id, "offset": offset}
            )
        weights = {word: idf[word] for word in words}
        index.checks.append(
            {
                "label": template.label,
                "mention": template.mention,
                "indexed_phrase": indexed_phrase,
                "key_phrases": [f" {' '.join(phrase)} " for phrase in phrases.values()],
                "before": start + SLACK_WORDS,
                "after": len(words) - start + SLACK_WORDS,
                "shares": [
                    {"word": word, "share": weight / sum(weights.values())}
                    for word, weight in weights.items()
                ],
            }
        )
    return index


def _find_candidates(words: Column, index: LicenseIndex) -> Column:
    """Return ``(start, template)`` wherever all indexed words of a template occur at their expected offsets."""
    n_templates = len(index.checks)
    indexed_words = sorted({word for postings in index.postings for word in postings})

    def lookup_candidates(positions: Column, postings: dict) -> Column:
        """Look up candidates, each packed into one integer because integer arrays intersect in linear time."""
        postings_map = _typed_literal(postings, _POSTINGS_SCHEMA)

        def lookup_position(position: Column) -> Column:
            return F.transform(
                F.coalesce(F.try_element_at(postings_map, words[position]), F.array()),
                lambda posting: (position - posting["offset"]).cast("long")
                * n_templates
                + posting["template"],
            )

        return F.flatten(F.transform(positions, lookup_position))

    def unpack_candidate(packed: Column) -> Column:
        return F.struct(
            (packed / n_templates).cast("int").alias("start"),
            (packed % n_templates).alias("template"),
        )

    candidates = let(
        F.filter(
            index_range(F.size(words)),
            lambda position: words[position].isin(indexed_words),
        ),
        lambda positions: reduce(
            F.array_intersect,
            (lookup_candidates(positions, postings) for postings in index.postings),
        ),
    )
    return F.transform(
        F.sort_array(F.filter(candidates, lambda packed: packed >= 0)), unpack_candidate
    )


def _verify_candidate(words: Column, start: Column, check: Column) -> Column:
    """Return the match at a candidate start position, or null if the text does not match the template."""
    context_start = F.greatest(start - check["before"], F.lit(0))
    has_indexed_phrase = (
        F.slice(words, start + 1, F.size(check["indexed_phrase"]))
        == check["indexed_phrase"]
    )

    def match_context(context_words: Column) -> Column:
        passage = F.concat_ws(" ", F.lit(""), context_words, F.lit(""))
        has_key_phrases = F.forall(
            check["key_phrases"], lambda phrase: F.contains(passage, phrase)
        )
        matched_shares = F.filter(
            check["shares"],
            lambda entry: F.array_contains(context_words, entry["word"]),
        )
        coverage = F.round(
            F.aggregate(
                matched_shares, F.lit(0.0), lambda acc, entry: acc + entry["share"]
            ),
            6,
        )
        match = F.struct(
            check["label"].alias("label"),
            check["mention"].alias("mention"),
            start.cast("long").alias("start"),
            F.when(check["mention"], MENTION_SCORE).otherwise(coverage).alias("score"),
        )
        return F.when(has_key_phrases & (coverage >= MIN_COVERAGE), match)

    return F.when(
        has_indexed_phrase,
        let(
            F.slice(words, context_start + 1, start + check["after"] - context_start),
            match_context,
        ),
    )


def _find_matches(words: Column, index: LicenseIndex) -> Column:
    checks = _typed_literal(index.checks, _CHECKS_SCHEMA)
    results = F.transform(
        _find_candidates(words, index),
        lambda candidate: let(
            checks[candidate["template"]],
            lambda check: _verify_candidate(words, candidate["start"], check),
        ),
    )
    has_rarest_word = F.arrays_overlap(
        words, _typed_literal(sorted(index.postings[0]), "array<string>")
    )
    return F.when(
        has_rarest_word, F.filter(results, lambda match: match.isNotNull())
    ).otherwise(F.array())


def scan_licenses(documents: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` for each row, with matches ordered by position.

    Each match has a ``label``, a ``mention`` flag (the license is only mentioned), the zero-based word
    offset of the indexed key phrase (``start``) and a ``score``: the matched fraction of the template's
    IDF weight, or ``MENTION_SCORE`` for mentions. If ``index`` is omitted, it is built in an extra pass
    over the documents.
    """
    index = index or build_index(compute_idf(documents))
    scan_result = let(
        _tokenize_column(F.col("text")),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            _find_matches(words, index).alias("matches"),
        ),
    )
    return documents.select("doc_id", F.inline(F.array(scan_result)))


def format_labels(matches: Column) -> Column:
    """Return the distinct match labels as a sorted, comma-separated string, empty if there are no matches."""
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")
