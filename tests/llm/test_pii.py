"""All names, addresses, numbers and credentials in this module are synthetic test data."""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tablewright.llm.pii import (
    detect_pii,
    redact_pii_spans,
    find_spans_in_lines,
    standard_pii_model,
)
from tablewright.llm.pii_examples import generate_synthetic_examples
from tablewright.llm.pii_patterns import find_validated_spans
from tablewright.llm.queries import personal_data
from tablewright.llm.semi_crf import Segments, SemiCrf, compute_marginals
from tests.helpers import to_multiset


def find_pii_with_regex(text):
    def is_luhn_valid(digits):
        return (
            sum(
                int(c)
                for i, d in enumerate(reversed(digits))
                for c in str(int(d) * (1 + i % 2))
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"a@._+-( é٣", "1", "0255", "256", "1.2.3", "4242" * 2, "x@y.z", "+1 555"]
        ),
        max_size=14,
    )
)
def test_validated_spans_match_reference_regexes_and_are_always_retained(fragments):
    text = "".join(fragments)
    assert find_validated_spans(text) == find_pii_with_regex(text)
    (detections,) = find_spans_in_lines(standard_pii_model(), [text])
    assert [span for span, validated in detections if validated] == find_pii_with_regex(
        text
    )


@pytest.mark.parametrize("seed", range(10))
def test_inference_matches_brute_force_segmentation(seed):
    rng = np.random.default_rng(seed)
    start, end = np.array(
        [(a, b) for a in range(4) for b in range(a + 1, min(a + 2, 4) + 1)]
    ).T
    segments = Segments(
        np.zeros(len(start), int), start, end, np.arange(len(start))[:, None]
    )
    model = SemiCrf(
        pd.Index(range(len(start))),
        2 * rng.standard_normal((len(start) + 1, 2)),
        rng.standard_normal((2, 2)),
    )
    scores = {}
    for labels in product([None, 0, 1], repeat=len(start)):
        path = tuple((i, label) for i, label in enumerate(labels) if label is not None)
        if all(end[i] <= start[j] for (i, _), (j, _) in pairwise(path)):
            transition_score = sum(
                model.transitions[a, b]
                for (i, a), (j, b) in pairwise(path)
                if end[i] == start[j]
            )
            scores[path] = transition_score + sum(
                model.weights[assignment] for assignment in path
            )

    best_path = max(scores, key=scores.get)
    viable_segments = model.viable(segments)
    assert model.decode(segments) == list(best_path)
    assert [
        (viable_segments.features[i, 0], label)
        for i, label in model.decode(viable_segments)
    ] == list(best_path)
    normalizer = np.exp(list(scores.values())).sum()
    for assignment, probability in np.ndenumerate(
        compute_marginals(segments, model.scores(segments), model.transitions)[0]
    ):
        assert probability == pytest.approx(
            sum(np.exp(s) for path, s in scores.items() if assignment in path)
            / normalizer
        )


def test_precision_and_recall_on_unseen_lines():
    examples = generate_synthetic_examples(1_500, seed=99)
    detections = find_spans_in_lines(
        standard_pii_model(), [line for line, _ in examples]
    )
    expected = {
        (line_index, span)
        for line_index, (_, spans) in enumerate(examples)
        for span in spans
    }
    predicted = {
        (line_index, span)
        for line_index, spans in enumerate(detections)
        for span, _ in spans
    }
    assert len(expected & predicted) >= 0.96 * max(len(expected), len(predicted))


def test_redacts_pii_and_preserves_other_text(documents):
    clean_text = "Version 2.0 came out on 2019-03-04, costs $1,299.00 and has 12 parts; see order 4410029381 or page 7."
    expected_by_text = {
        "😀 Write to a.lee@example.org.\nOr call (555) 010-9988 today": "😀 Write to [EMAIL].\nOr call [PHONE] today",
        "Dr. Alma Vestri, born 4 May 1971, lives at 12 Acorn Lane": "Dr. [NAME], born [BIRTH_DATE], lives at [ADDRESS]",
        "SSN 000-12-3456, card 4242 4242 4242 4242, from 192.0.2.7": "SSN [NATIONAL_ID], card [CARD], from [IP]",
        "root@192.0.2.7": "[EMAIL]",
        clean_text: clean_text,
        "": "",
        None: None,
    }
    docs = documents(*enumerate(expected_by_text))
    redacted_df = redact_pii_spans(docs)
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == list(
        expected_by_text.values()
    )


def test_edge_case_rows(documents):
    long_text = "a" * 300_000 + " 1" * 20_000 + " x@y.zz"
    docs = documents(
        (1, None), (None, ""), (2, "x@y.zz"), (2, "x@y.zz"), (3, long_text)
    ).withColumn("spans", lit(0))
    validated_df = detect_pii(docs).select(
        "doc_id", F.filter("spans", lambda span: span.validated)
    )
    short_text_spans = [("email", 0, 6, True)]
    long_text_spans = [("email", len(long_text) - 6, len(long_text), True)]
    assert to_multiset(validated_df) == to_multiset(
        [
            (1, []),
            (None, []),
            (2, short_text_spans),
            (2, short_text_spans),
            (3, long_text_spans),
        ]
    )
    assert detect_pii(documents()).count() == 0


def test_detects_injected_pii_in_sample_data_and_none_in_clean_text(
    spark, sample_dir, sample_rows
):
    rows_by_id = {
        row.doc_id: row for row in personal_data(spark, sample_dir("0.1")).collect()
    }
    for doc in sample_rows("documents", "0.1"):
        row = rows_by_id[doc["doc_id"]]
        if not re.search(r"[0-9]{2}|@|[0-9]\.[0-9]\.", doc["text"]):
            assert row.spans == ""
            continue
        spans = find_pii_with_regex(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert row.spans.count("secret:") >= len(
            re.findall('token = "[0-9a-f]{40}"', doc["text"])
        )
