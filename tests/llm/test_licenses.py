"""Test that candidate pruning misses no license found by brute-force passage-template matching."""

import random
import re
import textwrap
from collections import Counter, defaultdict

import pytest

from tests.llm.support import make_docs_df, edge_case_rows, sorted_rows, random_text
from tillstream.llm.license_templates import get_standard_templates
from tillstream.llm.licenses import (
    DICE_THRESHOLD,
    find_license_matches,
    build_license_report,
)
from tillstream.llm.queries import license_scan

TEMPLATES_SCHEMA = "license string, text string"

# The license text is verbatim; the copyright holder is a test placeholder.
BSD_2 = """Copyright (c) 2020, Nobody

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
BSD_3 = BSD_2.replace(
    "THIS SOFTWARE IS",
    """3. Neither the name of Nobody nor the names of its contributors may be used to
   endorse or promote products derived from this software without specific
   prior written permission.

THIS SOFTWARE IS""",
)


def words(text):
    return re.findall(
        r"[0-9]+\.[0-9]+|[^\W_]+", text.lower().replace("licenc", "licens")
    )


def bigrams(tokens):
    return set(zip(tokens, tokens[1:]))


def candidate_passages(text, max_template_size, threshold):
    segments = [
        segment for segment in map(words, re.split(r"\n|[.!?]\s", text)) if segment
    ]
    for start in range(len(segments)):
        tokens = []
        for end in range(start, len(segments)):
            tokens += segments[end]
            passage_bigrams = bigrams(tokens)
            if (
                2 * max_template_size / (len(passage_bigrams) + max_template_size)
                < threshold
            ):
                break
            yield range(start, end + 1), passage_bigrams


def brute_force_license_matches(rows, threshold):
    templates = [
        (name, bigrams(words(text))) for name, text in get_standard_templates()
    ]
    max_template_size = max(len(template) for _, template in templates)
    inverted_index, results = defaultdict(list), []
    for template_id, (name, template) in enumerate(templates):
        for bigram in template:
            inverted_index[bigram].append((template_id, name, len(template)))
    for doc_id, text in rows:
        matches, best_dice, covered_segments, matched_licenses = [], {}, set(), set()
        for span, passage_bigrams in candidate_passages(
            text, max_template_size, threshold
        ):
            overlaps = Counter(
                posting
                for bigram in inverted_index.keys() & passage_bigrams
                for posting in inverted_index[bigram]
            )
            scores = [
                (-2 * overlap / (len(passage_bigrams) + size), name, overlap)
                for (_, name, size), overlap in overlaps.items()
            ]
            neg_dice, name, overlap = min(scores, default=(0, None, 0))
            if -neg_dice >= threshold:
                best_dice[name] = max(best_dice.get(name, 0), -neg_dice)
                matches.append(
                    (
                        len(passage_bigrams) - 2 * overlap,
                        neg_dice,
                        len(span),
                        list(span),
                        name,
                    )
                )
        for *_, span, name in sorted(matches):
            if covered_segments.isdisjoint(span):
                covered_segments.update(span)
                matched_licenses.add(name)
        results += [(doc_id, name, best_dice[name]) for name in matched_licenses]
    return results


@pytest.mark.parametrize("threshold", [DICE_THRESHOLD, 0.5])
def test_matches_brute_force_on_embedded_edited_templates(spark, threshold):
    rng, rows = random.Random(4), []
    for doc_id, (_, template) in enumerate(get_standard_templates()):
        edited = " ".join(word for word in template.split() if rng.random() > 0.06)
        separator = rng.choice([" ", ". ", "\n", "\n\n"])
        rows.append(
            (
                doc_id,
                separator.join(
                    [
                        random_text(doc_id, rng.choice([0, 1, 20])),
                        edited,
                        random_text(-doc_id, 1),
                    ]
                ),
            )
        )
    matches_df = find_license_matches(make_docs_df(spark, rows), threshold=threshold)
    assert (
        sorted_rows(matches_df)
        == sorted_rows(brute_force_license_matches(rows, threshold))
        != []
    )


@pytest.mark.parametrize("threshold", [DICE_THRESHOLD, 0.5])
def test_matches_brute_force_on_wrapped_repeated_and_adjacent_templates(
    spark, threshold
):
    rng, rows = random.Random(5), []
    texts = [text for _, text in get_standard_templates()]
    for doc_id in range(20):
        parts = rng.choices(texts, map(len, texts), k=3) + [
            random_text(doc_id, 300),
            "Ka lo. " * 10,
        ]
        joined = " ".join(rng.choices(parts, k=5))
        edited = " ".join(word for word in joined.split() if rng.random() > 0.03)
        rows.append((doc_id, textwrap.fill(edited, rng.choice([30, 70, 5000]))))
    matches_df = find_license_matches(make_docs_df(spark, rows), threshold=threshold)
    assert (
        sorted_rows(matches_df)
        == sorted_rows(brute_force_license_matches(rows, threshold))
        != []
    )


def test_detects_standalone_and_embedded_bsd_licenses(spark):
    filler = "\n\n".join(textwrap.fill(random_text(seed, 60)) for seed in range(40))
    cases = [
        (BSD_2, [2]),
        (BSD_3, [3]),
        (BSD_2 + BSD_3, [2, 3]),
        (BSD_3 + BSD_2, [2, 3]),
    ]
    cases += [(f"{filler}\n{text}{filler}", variants) for text, variants in cases]
    cases += [
        (textwrap.indent(text, " * ", bool), variants) for text, variants in cases
    ]
    matches = find_license_matches(
        make_docs_df(spark, enumerate(text for text, _ in cases))
    ).collect()
    assert sorted_rows(row[:2] for row in matches) == sorted_rows(
        (doc_id, f"BSD-{variant}-Clause")
        for doc_id, (_, variants) in enumerate(cases)
        for variant in variants
    )
    assert min(row.dice for row in matches) > 0.95


def test_verbatim_bsd_license_ranks_above_all_rights_reserved(spark):
    docs = make_docs_df(
        spark, [(1, BSD_2.replace("Nobody", "Nobody\nAll rights reserved."))]
    )
    assert sorted_rows(build_license_report(docs)) == [(1, 2, "BSD-2-Clause", 1.0)]


def test_detects_line_wrapped_templates_mid_paragraph(spark):
    names, texts = zip(*get_standard_templates())
    wrap = textwrap.TextWrapper(24, subsequent_indent="# ", break_long_words=False).fill
    docs = make_docs_df(
        spark,
        enumerate(
            wrap(f"{random_text(1, 20)}. {text}. {random_text(2, 20)}")
            for text in texts
        ),
    )
    report_df = build_license_report(docs)
    assert sorted_rows(report_df) == sorted_rows(
        (doc_id, 1, name, 1.0) for doc_id, name in enumerate(names)
    )


def test_passage_size_is_bounded_by_distinct_bigrams_not_line_count(spark):
    docs = make_docs_df(
        spark, [(1, "ka lo mi\nuse it\n" + "very\n" * 5000 + "well\nru sa vi")]
    )
    templates_df = make_docs_df(
        spark, [("A", "Use it very, very well")], TEMPLATES_SCHEMA
    )
    assert sorted_rows(find_license_matches(docs, templates_df, threshold=1)) == [
        (1, "A", 1.0)
    ]


def test_each_template_matches_its_own_license(spark):
    names, texts = zip(*get_standard_templates())
    report_df = build_license_report(
        make_docs_df(spark, enumerate(text.replace(". ", ", ") for text in texts))
    )
    assert sorted_rows(report_df) == sorted_rows(
        (doc_id, 1, name, 1.0) for doc_id, name in enumerate(names)
    )


def test_handles_edge_cases_and_line_wrapped_header(spark):
    header = "# THIS is free and unencumbered\n# software released into the public domain.\n#\nx"
    multi_license_text = (
        "(c) 2020 Nobody. All rights reserved. Released under the MIT licence"
    )
    docs = make_docs_df(
        spark,
        [
            *edge_case_rows(),
            (None, header),
            (5, multi_license_text),
            (5, multi_license_text),
        ],
    )
    report = build_license_report(docs).collect()
    assert len(report) == len(edge_case_rows()) + 3
    assert sorted_rows(row for row in report if row.n_licenses) == sorted_rows(
        [
            (None, 1, "Unlicense", 1.0),
            *[(5, 2, "LicenseRef-All-Rights-Reserved", 1.0)] * 2,
        ]
    )


def test_custom_templates_handle_ties_nulls_and_empty_input(spark):
    docs = make_docs_df(spark, [(1, "use it well")])
    templates = [("B", "Use it well"), ("A", "use it, well")]
    templates += [(None, "use it well"), ("C", None), ("D", "")]
    assert sorted_rows(
        find_license_matches(docs, make_docs_df(spark, templates, TEMPLATES_SCHEMA))
    ) == [(1, "A", 1.0)]
    assert sorted_rows(
        build_license_report(docs, make_docs_df(spark, [], TEMPLATES_SCHEMA))
    ) == [(1, 0, None, None)]
    assert build_license_report(make_docs_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, samples):
    docs = spark.read.parquet(f"{samples}/sf0.001/documents.parquet").select(
        "doc_id", "text"
    )
    matches_df = (
        license_scan(spark, f"{samples}/sf0.001")
        .filter("n_licenses > 0")
        .drop("n_licenses")
    )
    assert (
        sorted_rows(matches_df)
        == sorted_rows(brute_force_license_matches(docs.collect(), DICE_THRESHOLD))
        != []
    )
