import re

from tablewright.llm.license_signatures import SIGNATURES, parse_signatures
from tablewright.llm.licenses import find_licenses
from tablewright.llm.queries import document_licenses
from tests.helpers import to_multiset, get_physical_plan
from tests.llm.helpers import tokenize_words

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
STATEMENTS = {
    "Licensed under CC BY-NC-SA 4.0.": {"cc-by-nc-sa"},
    "See the GNU Lesser General Public License v2.1": {"lgpl-2.1"},
    "the GNU General\nPublic License as published by the Free Software Foundation, either version 3": {
        "gpl-3.0"
    },
    "SPDX-License-Identifier: Apache-2.0 OR BSD-3-Clause": {
        "apache-2.0",
        "bsd-3-clause",
    },
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": {
        "mit"
    },
    "https://creativecommons.org/licenses/by-nd/4.0/": {"cc-by-nd"},
    "TOUS DROITS RÉSERVÉS": {"proprietary"},
    "Er kam mit Lizenz und Apache helicopter; submit license plates, cc: bye": set(),
}


def brute_force_license_matches(text, rules):
    """Apply every rule to the text without prefiltering, then suppress overlapping matches by pairwise comparison."""
    normalized = f" {' '.join(tokenize_words(text))} "
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, signature in enumerate(rules)
        for match in re.finditer(f" (?:{signature.pattern})(?= )", normalized)
    ]
    outermost = [
        d
        for d in matches
        if not any(
            o[0] <= d[0] and o[1] >= d[1] and (o[:2] != d[:2] or o < d) for o in matches
        )
    ]
    unsuppressed = [
        d
        for d in outermost
        if not any(o[0] < d[1] and d[0] < o[1] and o[2] < d[2] for o in outermost)
    ]
    return [
        (*d, rules[d[2]].label, rules[d[2]].confidence, d not in unsuppressed)
        for d in sorted(matches)
    ]


def test_every_signature_requires_its_keyword_as_whole_word():
    assert len(SIGNATURES) > 200
    for signature in SIGNATURES:
        required = signature.pattern
        while "(" in required:
            required = re.sub(r"\([^()]*\)\??", " ", required)
        assert signature.keyword in required.split() and "|" not in required, signature


def test_statements_get_most_specific_label(documents):
    rows = find_licenses(documents(*enumerate(STATEMENTS))).orderBy("doc_id").collect()
    assert [
        {d.label for d in row.detections if not d.suppressed} for row in rows
    ] == list(STATEMENTS.values())


def test_edge_cases_match_brute_force(documents):
    texts = [
        None,
        "",
        "...",
        "cc by",
        "CC-BY cc by cc_by",
        "ÇÇ BY écc by cc byé",
        " ".join(STATEMENTS),
        *STATEMENTS,
    ]
    rows = [
        *enumerate(texts),
        (3, "cc by"),
        (3, "mit license"),
        (None, "x " * 100_000 + "MIT License"),
    ]
    result_df = find_licenses(documents(*rows))
    assert to_multiset(result_df) == to_multiset(
        [
            (
                doc_id,
                len(tokenize_words(text)),
                brute_force_license_matches(text, SIGNATURES),
            )
            for doc_id, text in rows
        ]
    )
    assert find_licenses(documents()).count() == 0


def test_containment_overrides_priority_and_rule_order_breaks_ties(documents):
    rules = parse_signatures("inner <b>\nfirst <c> d\nsecond a <b> c\nsame c <d>", 0.5)
    (row,) = find_licenses(documents((1, "a b c d")), rules).collect()
    assert [(d.label, d.suppressed) for d in row.detections] == [
        ("second", True),
        ("inner", True),
        ("first", False),
        ("same", True),
    ]


def test_detects_all_repeated_mentions(documents):
    (row,) = find_licenses(documents((1, "cc by " * 20_000))).collect()
    assert [detection.start for detection in row.detections] == list(
        range(0, 40_000, 2)
    )


def test_sample_data_is_scanned_without_udfs_in_one_shuffle(
    spark, sample_dir, sample_rows
):
    def build_expected_row(doc):
        words = tokenize_words(doc["text"])
        matches = [
            (i, label)
            for phrase, label in PHRASES.items()
            for i in range(len(words))
            if words[i : i + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [i for i, _ in matches]
        labels = {label for _, label in matches}
        return (
            doc["doc_id"],
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(sorted(labels)),
        )

    result_df = document_licenses(spark, sample_dir("0.01"))
    assert get_physical_plan(result_df).count("Exchange") == 1 and not re.search(
        "Python|Arrow", get_physical_plan(result_df)
    )
    rows = result_df.collect()
    assert to_multiset([row[:6] for row in rows]) == to_multiset(
        list(map(build_expected_row, sample_rows("documents")))
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert all((0 < row.score <= 1) == bool(row.labels) for row in rows)
