import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from tablewright.llm.piece_encoding import LONG_WORD_THRESHOLD, decode_ids, encode_texts
from tablewright.llm.queries import PIECE_MODEL, load_default_vocabulary, token_digests
from tests.helpers import to_multiset, get_physical_plan

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a  b ",
    "a\n\tb",
    "▁a▁",
    "<s><0x41></s>",
    "\x00�😀\U0010ffff",
    "日本語のテキスト" * 50,
    "ﬁ Å",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


@settings(max_examples=300)
@given(st.lists(st.text() | st.text("ab ▁\n=é-"), min_size=1, max_size=5))
def test_encoding_matches_sentencepiece(vocabulary, library, texts):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize(
    "length", [LONG_WORD_THRESHOLD - 1, LONG_WORD_THRESHOLD, 20_000]
)
def test_long_words_and_tied_merges_match_sentencepiece(vocabulary, library, length):
    texts = [
        "a" * length,
        " " * length,
        "=" * length,
        "".join(random.Random(1).choices("etaoins", k=length)),
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(
            st.integers(0, 270)
            | st.integers(0, 31_999)
            | st.sampled_from([1, 172, 198])
        ),
        min_size=1,
    )
)
def test_decoding_matches_sentencepiece(vocabulary, library, id_lists):
    decoded = vocabulary.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library.decode(ids) if ids else "" for ids in id_lists
    ]


def test_preserves_edge_case_rows_and_overwrites_conflicting_columns(
    documents, vocabulary, library
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (1, " "),
        (99, "word " * 300_000),
    ]
    docs = documents(*rows).withColumns({"ids": lit("old"), "decoded": lit(1)})
    encoded_df = encode_texts(docs, vocabulary, with_decoded=True)
    assert encoded_df.columns == docs.columns
    expected = [
        (doc_id, ids := library.encode(text or ""), library.decode(ids) if ids else "")
        for doc_id, text in rows
    ]
    assert to_multiset(encoded_df.select("doc_id", "ids", "decoded")) == to_multiset(
        expected
    )
    assert get_physical_plan(encoded_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(encoded_df)
    assert encode_texts(documents(), vocabulary).count() == 0


def test_invalid_utf8_encodes_as_replacement_characters(spark, vocabulary, library):
    malformed_df = spark.sql("SELECT cast(X'61FF' AS string) AS text")
    assert encode_texts(malformed_df, vocabulary).first().ids == library.encode("a�")


def test_decodes_null_and_out_of_vocabulary_ids(frame, vocabulary):
    ids_df = frame(
        "ids array<long>", (None,), ([],), ([264, None, 287],), ([-1],), ([32_000],)
    )
    assert [row.decoded for row in decode_ids(ids_df, vocabulary).collect()] == [
        "",
        "",
        "a b",
        " ⁇ ",
        " ⁇ ",
    ]


def test_sample_digests_match_sentencepiece(spark, sample_dir, sample_rows, library):
    def build_expected_row(doc):
        ids = library.encode(doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        )
        return doc["doc_id"], len(ids), *digests

    assert to_multiset(token_digests(spark, sample_dir("0.01"))) == to_multiset(
        list(map(build_expected_row, sample_rows("documents")))
    )
