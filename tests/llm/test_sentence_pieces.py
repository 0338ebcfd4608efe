import struct
from hashlib import sha256

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from ballotmill.llm.blocks import CodePointBuffer, SegmentEncoder, framed
from ballotmill.llm.sentence_pieces import (
    SENTENCEPIECE_MODEL,
    MergeVocabulary,
    decode_pieces,
    encode_pieces,
    sentence_piece_round_trip,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    edge_case_rows,
    read_sample_rows,
    tokenizer_path,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted

FRAGMENTS = st.sampled_from(
    [*" \n▁.é1aa", "  ", "the", "ing", "<s>", "-" * 7]
) | st.text(max_size=3)


@pytest.fixture(scope="module")
def model():
    return tokenizer_path(SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def vocabulary(library):
    return MergeVocabulary(library)


@hypothesis.settings(deadline=None, max_examples=500)
@hypothesis.given(
    st.lists(st.lists(FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=4)
)
def test_bpe_merges_match_sentencepiece(library, vocabulary, texts):
    code_points = CodePointBuffer(library.normalize(texts))
    encoded = SegmentEncoder(vocabulary.encode_segments).encode(
        code_points, vocabulary.cuts(code_points)
    )
    assert framed(*encoded, None, None).to_pylist() == library.encode(texts)
    unsegmented = [vocabulary.merged_alone(text) for text in library.normalize(texts)]
    assert unsegmented == [ids.tobytes() for ids in library.encode_as_numpy(texts)]


def test_sample_round_trip(spark, sample_dir, library):
    def build_expected_row(doc):
        ids = library.encode(doc["text"], add_bos=True, add_eos=True)
        hash_inputs = {
            "ids_sha256": struct.pack(f"<{len(ids)}I", *ids),
            "decoded_sha256": library.decode(ids).encode(),
        }
        return (
            doc
            | {"n_tokens": len(ids)}
            | {name: sha256(data).hexdigest() for name, data in hash_inputs.items()}
        )

    result = sentence_piece_round_trip(spark, sample_dir)
    assert_same_rows(
        result, list(map(build_expected_row, read_sample_rows(sample_dir, "documents")))
    )


@pytest.mark.parametrize("framing", [True, False])
def test_encodes_and_decodes_edge_case_rows(spark, model, library, framing):
    docs = with_clashing_columns(
        spark.createDataFrame(edge_case_rows(), DOCUMENTS_SCHEMA)
    )
    encode_options = {"add_bos": framing, "add_eos": framing}
    expected = [
        {"doc_id": doc_id, "ids": library.encode(text or "", **encode_options)}
        for doc_id, text in edge_case_rows()
    ]
    expected = [row | {"decoded": library.decode(row["ids"])} for row in expected]
    encoded = encode_pieces(
        docs,
        model,
        add_begin=framing,
        add_end=framing,
        outputs=("ids", "decoded"),
        check=framing,
    )
    assert_same_rows(encoded, expected)
    assert_same_rows(decode_pieces(encoded, model), expected)


def test_invalid_token_ids_decode_to_null(spark, model):
    df = spark.createDataFrame(
        list(enumerate([None, [None], [-1], [32_000], []])),
        "doc_id long, ids array<long>",
    )
    assert collect_sorted(decode_pieces(df, model), "decoded") == [None] * 4 + [""]


def test_unigram_model_fails_validation(spark, model, sample_dir, tmp_path):
    # Build a synthetic model: the appended bytes are a trainer setting that changes the model type to unigram.
    with open(model, "rb") as original:
        (tmp_path / "unigram.model").write_bytes(original.read() + b"\x12\x02\x18\x01")
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    with pytest.raises(PythonException, match="not encoded as by sentencepiece"):
        encode_pieces(docs, str(tmp_path / "unigram.model")).collect()


def test_empty_input(spark, model):
    assert decode_pieces(
        encode_pieces(spark.createDataFrame([], DOCUMENTS_SCHEMA), model), model
    ).isEmpty()
