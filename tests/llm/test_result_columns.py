"""Check the output schemas (column names, order and types) of the corpus plans, which downstream systems depend on."""

import pytest

import corpus_pipeline
from ballotmill.llm.decontamination import benchmark_overlaps
from ballotmill.llm.embedding_dedup import embedding_groups
from ballotmill.llm.exact_dedup import exact_copies
from ballotmill.llm.jaccard_join import jaccard_groups
from ballotmill.llm.line_dedup import line_deduplicated_texts
from ballotmill.llm.mixing import balanced_mix
from ballotmill.llm.sentence_pieces import sentence_piece_round_trip
from ballotmill.llm.source_divergence import source_divergences
from ballotmill.llm.token_files import token_file_round_trip
from ballotmill.llm.toxicity import toxicity_scores
from ballotmill.llm.warc import warc_round_trip

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}
EXPECTED_COLUMNS = {
    token_file_round_trip: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    jaccard_groups: "doc_id bigint, n_shingles bigint, component_id bigint",
    toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int, terms array<string>",
    line_deduplicated_texts: "doc_id bigint, text string, removed_lines bigint",
    sentence_piece_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    embedding_groups: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    exact_copies: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    balanced_mix: (
        "doc_id bigint, source string, lang string, topic string, n_tokens bigint, probability double, "
        "sampled boolean, target_miss double"
    ),
    warc_round_trip: (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
        "problem string"
    ),
    benchmark_overlaps: (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    ),
    source_divergences: "lang string, source string, part string, item string, value bigint, rank int",
    corpus_pipeline.run: "doc_id bigint, n_tokens bigint, ids array<int>, ids_sha256 string, decoded_sha256 string",
}


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("plan", EXPECTED_COLUMNS)
def test_output_schema(spark, empty_corpus, plan):
    assert (
        ", ".join(map(" ".join, plan(spark, empty_corpus).dtypes))
        == EXPECTED_COLUMNS[plan]
    )
