"""Small corpora and helpers shared by the corpus operator tests. All texts are synthetic."""

import os
import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus some that require quoting.
CLASHING_COLUMNS = (
    "id row text_key digest content salt lines cuts rate copies draw value_0 n_tokens node size score judged stays "
    "lookup_key position payload record vector part parts found earlier n_hit step steps rows moves term total "
    "a.b back`tick"
).split()


def random_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  words \n",
    "Mixed CASE, it's 12,345.6!  \n\n\tnext line  x 　 y\x1c z\x85.",
    "ภาษาไทย 中文 🙂👩‍👩‍👧 é İ ß \U000e0041",
    "nul\0byte <s> </s> <unk> <0x41> ▁ ▁▁x <|endoftext|> a<|endoftext|>  <|endoftext|>.",
    " " * 100 + "x" * 3000 + "\n" * 50,
    random_text("long", 60_000),
]


def edge_case_rows():
    """Return a row per edge-case text, plus a duplicate row, a duplicate ID with new text, and null and negative IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    return rows + [
        rows[4],
        (4, "another text"),
        (None, "no id"),
        (None, None),
        (-5, "negative"),
    ]


def with_clashing_columns(df):
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CLASHING_COLUMNS
            if name not in df.columns
        ),
    )


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_sample_rows(sample_dir, table):
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()


def run_duckdb_query(query, data_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "conversations", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        cursor = connection.execute(query)
        return [
            dict(zip((column[0] for column in cursor.description), row))
            for row in cursor.fetchall()
        ]


def components(num_nodes, edges):
    """Return the connected component of each node in `range(num_nodes)`, as a set of nodes."""
    groups = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    return groups


def min_non_null(ids):
    return min((value for value in ids if value is not None), default=None)


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
