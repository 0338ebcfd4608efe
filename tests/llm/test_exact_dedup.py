from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ballotmill.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    drop_exact_duplicates,
    exact_copies,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_no_python_udfs,
    edge_case_rows,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted

ROWS = (
    edge_case_rows()
    + [(100 + n, "hot") for n in range(300)]
    + [(500, "Hot"), (501, "hop"), (None, "hop"), (502, "hot ")]
)


def expected_rows(rows, digest):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        dedup_fields = {
            "keep_id": keep_id,
            "group_size": len(group_ids),
            "kept": doc_id == keep_id,
        }
        yield {"doc_id": doc_id, **dedup_fields, "digest": digest(text or "")}


def test_sample_matches_reference_sql(spark, sample_dir):
    result = exact_copies(spark, sample_dir)
    assert_same_rows(result, run_duckdb_query(EXACT_DUPLICATES_SQL, sample_dir))
    assert_no_python_udfs(result)


@pytest.mark.parametrize("salts", [1, 3])
def test_handles_edge_cases_and_hot_key(spark, settings, salts):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = find_exact_duplicates(
        with_clashing_columns(spark.createDataFrame(ROWS, DOCUMENTS_SCHEMA)),
        salts=salts,
    )
    assert_same_rows(
        result,
        list(expected_rows(ROWS, lambda text: sha256(text.encode()).hexdigest())),
    )


def test_digest_collisions_do_not_merge_distinct_texts(spark):
    result = find_exact_duplicates(
        spark.createDataFrame(ROWS, DOCUMENTS_SCHEMA), digest=F.length
    )
    assert_same_rows(result, list(expected_rows(ROWS, len)))


def test_normalisation_groups_case_variants(spark):
    docs = spark.createDataFrame([(1, "Hot"), (2, "hot"), (3, "hop")], DOCUMENTS_SCHEMA)
    assert collect_sorted(
        find_exact_duplicates(docs, normalise=F.lower), "doc_id", "keep_id"
    ) == [(1, 2), (2, 2), (3, 3)]


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_schema(spark):
    docs = with_clashing_columns(spark.createDataFrame(ROWS, DOCUMENTS_SCHEMA))
    deduplicated = drop_exact_duplicates(docs)
    expected_by_text = {
        row["digest"]: {"doc_id": row["keep_id"]} for row in expected_rows(ROWS, str)
    }
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted(deduplicated, "doc_id") == collect_sorted(
        expected_by_text.values(), "doc_id"
    )


def test_empty_input(spark):
    docs = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    assert (
        find_exact_duplicates(docs).isEmpty() and drop_exact_duplicates(docs).isEmpty()
    )
