"""End-to-end tests for the corpus pipeline. All documents and insults are synthetic test data."""

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from ballotmill.llm.sentence_pieces import SENTENCEPIECE_MODEL
from tests.llm.corpus import (
    edge_case_rows,
    random_text,
    tokenizer_path,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows_of, collect_sorted

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NOTICE = "all rights\nare kept\nby someone"


def write_data_folder(spark, data_dir, rows, labels):
    with_clashing_columns(spark.createDataFrame(rows, SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = {
        100 + n: random_text(n, 60, 300) + (f" idiot w{n}" if n % 5 == 0 else "")
        for n in range(300)
    }
    texts |= {
        500: f"first\n{NOTICE}",
        501: f"{NOTICE}\nsecond",
        502: NOTICE,
        503: texts[101] + " more",
    }
    rows = [
        (n, text, "th" if n % 4 else "en", "web" if n % 7 else "books", len(text))
        for n, text in texts.items()
    ]
    rows += [(doc_id, text, None, None, None) for doc_id, text in edge_case_rows()]
    rows += [
        (
            600 + n,
            random_text(f"mixed {n}", 60),
            *((None, "web") if n % 2 else ("en", None)),
            None,
        )
        for n in range(20)
    ]
    data_dir = write_data_folder(
        spark, tmp_path, rows, [(100 + n, int(n % 5 == 0)) for n in range(200)]
    )

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], data_dir).write.parquet(f"{tmp_path}/{name}")
        stage_dfs.append(spark.read.parquet(f"{tmp_path}/{name}"))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw_ids, non_toxic_ids, line_dedup_ids, doc_dedup_ids, sampled_ids, _ = (
        collect_sorted(df, "doc_id") for df in stage_dfs
    )

    assert set(raw_ids) - set(non_toxic_ids) == set(range(100, 400, 5))
    assert set(non_toxic_ids) - set(line_dedup_ids) == {502}
    assert collect_sorted(
        stage_dfs[2].where(F.col("doc_id") == 501), "text", "n_chars"
    ) == [("second", 6)]
    assert set(line_dedup_ids) - set(doc_dedup_ids) == {503} and (
        line_dedup_ids.count(4),
        doc_dedup_ids.count(4),
    ) == (3, 2)
    assert set() < set(sampled_ids) < set(doc_dedup_ids)
    tokenizer = SentencePieceProcessor(
        model_file=tokenizer_path(SENTENCEPIECE_MODEL), add_bos=True, add_eos=True
    )
    expected = [
        row | {"ids": tokenizer.encode(row["text"] or "")}
        for row in rows_of(stage_dfs[4])
    ]
    assert_same_rows(stage_dfs[5].select("doc_id", "ids"), expected)
    assert_same_rows(corpus_pipeline.run(spark, data_dir), stage_dfs[5])


@pytest.mark.filterwarnings("error::ballotmill.llm.mixing.TargetsNotMet")
def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, [], [])
    ).isEmpty()
