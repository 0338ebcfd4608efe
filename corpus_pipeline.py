"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes (spark, docs, data_dir) and processes the full output of the previous stage. Every stage except the
last preserves the columns of `documents`.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.llm.jaccard_join import JaccardJoin
from ballotmill.llm.line_dedup import remove_repeated_lines
from ballotmill.llm.mixing import sample_balanced
from ballotmill.llm.sentence_pieces import SENTENCEPIECE_MODEL, encode_pieces
from ballotmill.llm.staging import materialize
from ballotmill.llm.toxicity import train_toxicity_model
from ballotmill.sources.filesystem import escape_glob
from ballotmill.sources.tables import ensure_parallelism
from ballotmill.sources.workspace import new_output_path, scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it classifies as toxic.

    Null or empty text has no toxic words, and long text is scored without truncation. Duplicate rows are kept or
    dropped together. Other columns pass through regardless of name or value, and empty input yields empty output.
    """
    docs = ensure_parallelism(docs, "doc_id")
    return train_toxicity_model(spark, docs, data_dir).without_toxic(docs)


def cut_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and drop documents this reduces to whitespace.

    Null or empty text is unchanged, and long text is searched without truncation. Duplicate rows count as one document
    and get the same edits. n_chars is recomputed for modified documents. Other columns pass through regardless of
    name, and empty input yields empty output.
    """
    removed_count_col = "removed" + "_" * max(map(len, docs.columns))
    deduped_df = remove_repeated_lines(docs, count_column=removed_count_col)
    is_modified = F.col(removed_count_col) > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    return (
        deduped_df.where(~is_modified | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .drop(removed_count_col)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 over five-word shingles).

    Text that is null or has no words never matches, and long text is compared without truncation. Duplicate rows that
    contain words are reduced to one, and null ids sort last. Other columns pass through regardless of name, and empty
    input yields empty output.
    """
    return JaccardJoin(width=5, threshold=0.8).one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample, without replacement, the largest mix that is balanced across sources, languages and learned topics.

    A null source or language is its own category. Null or empty text has no tokens and is sampled like the rest of its
    stratum, and long text is counted in full. Duplicate rows are kept or dropped together. Other columns pass through
    regardless of name, and empty input yields empty output.
    """
    return sample_balanced(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids between BOS and EOS, with a SHA-256 digest of the decoded text.

    Null or empty text yields only BOS and EOS, and long text is encoded without truncation. Each input row yields one
    output row, even with a null or duplicate id. Other columns are dropped regardless of name, and empty input yields
    empty output.
    """
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL)
    encoded_df = encode_pieces(
        docs, model_path, outputs=("n_tokens", "ids", "ids_sha256", "decoded")
    )
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = spark.read.parquet(escape_glob(f"{data_dir}/documents.parquet"))
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_folder(spark) as scratch_dir:
        for stage in cleaning_stages:
            docs = materialize(stage(spark, docs, data_dir), scratch_dir)
        return materialize(
            final_stage(spark, docs, data_dir), new_output_path(spark, "training-mix")
        )
