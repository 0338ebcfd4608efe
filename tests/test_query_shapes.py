"""Physical plan tests for large tables: JVM execution, no cross joins, predicate pushdown and column pruning."""

import re

import pytest

from ballotmill import Election
from ballotmill.jobs.catalog import get_all_plans
from ballotmill.jobs.digitizing import decode_replies, flag_current_replies
from ballotmill.jobs.rankings import top_results
from ballotmill.jobs.scans import preprocess_required_pages
from ballotmill.operators.joining import fits_broadcast
from ballotmill.operators.totals import select_vote_lines, join_ballot_lines
from ballotmill.schemas import SCHEMAS
from ballotmill.sources.filesystem import escape_glob
from ballotmill.sources.workspace import checkpoint
from ballotmill.vocabulary import LIST

PLANS = get_all_plans()
NARROW_QUERIES = (
    "recover_entry_counts",
    "word_mismatches",
    "cross_check_entries",
    "parse_tally_names",
    "read_tally_rows",
)
TOP_K_QUERIES = (
    "catalog_form_scans",
    "load_vote_rows",
    "top_results_by_province",
    "top_units_in_subdistrict",
)
JOIN_QUERIES = (
    "assemble_form_scores",
    "resolve_party_names",
    "count_progress",
    "supply_gap_map",
    "candidate_leaderboard",
)
PYTHON_FALLBACK_UDFS = {"_unpack_exactly", "_reduce_entities"}


@pytest.fixture
def explained(settings, capsys):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "1k",
        }
    )

    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", NARROW_QUERIES + TOP_K_QUERIES + JOIN_QUERIES)
def test_physical_plan_uses_expected_operators(spark, sample_dir, explained, name):
    plan = explained(PLANS[name](spark, sample_dir))
    assert not re.search(
        "BatchEvalPython|MapInArrow|CartesianProduct|BroadcastNestedLoopJoin|BroadcastExchange",
        plan,
    )
    udf_calls = re.findall(
        r"\) ArrowEvalPython\n.*\nArguments: \[(\w+)\(CASE WHEN", plan
    )
    assert (
        len(udf_calls) == plan.count(") ArrowEvalPython")
        and set(udf_calls) <= PYTHON_FALLBACK_UDFS
    )
    assert ("Exchange" not in plan) == (name in NARROW_QUERIES)
    assert name not in TOP_K_QUERIES or re.search(
        r"(row_number|rank)\(.*\), \d+, Partial", plan
    )


def test_filter_does_not_recompute_spelling_correction(spark, sample_dir, explained):
    unfiltered_plan, filtered_plan = (
        explained(PLANS[name](spark, sample_dir)) for name in NARROW_QUERIES[:2]
    )
    assert (
        filtered_plan.count("levenshtein") == unfiltered_plan.count("levenshtein") > 0
    )


def test_selection_filters_are_pushed_down(spark, sample_dir, explained):
    plan = explained(
        top_results(
            Election.from_folder(spark, sample_dir).where(
                LIST, area=["1", "2"], unit=[]
            )
        )
    )
    assert f"EqualTo(election_type,{LIST})" in plan and "In(area, [1,2])" in plan
    assert "ReadSchema: struct<lid:string,area:string>" in plan
    assert "source_file" not in plan and "candidates.parquet" not in plan


def test_list_votes_are_not_shuffled_when_only_candidates_exceed_broadcast_threshold(
    spark, sample_dir, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    election = Election.from_folder(spark, sample_dir)
    assert fits_broadcast(election.parties) and not fits_broadcast(election.candidates)
    join_ballot_lines(
        election, select_vote_lines(election).drop("election_type")
    ).explain()
    party_plan, candidate_plan = re.split(r"(?m)^   \+- ", capsys.readouterr().out)
    assert (
        "party_key" in party_plan
        and "BroadcastHashJoin" in party_plan
        and "hashpartitioning" not in party_plan
    )
    assert "SortMergeJoin" in candidate_plan and re.search(
        r"Filter .*isnotnull\(.*candidate_key", candidate_plan
    )


def test_raw_pixels_are_never_shuffled(spark, sample_dir, explained):
    form_scans = spark.read.schema(SCHEMAS["form_scans"]).parquet(
        escape_glob(f"{sample_dir}/form_scans.parquet")
    )
    plan = explained(preprocess_required_pages(form_scans))
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert shuffle_inputs and not any(
        re.search(r"\b(pixels|rasters)#", columns) for columns in shuffle_inputs
    )


def test_page_text_is_shuffled_once(spark, sample_dir, explained):
    responses = spark.read.parquet(f"{sample_dir}/ocr_responses.parquet").coalesce(2)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)",
        explained(flag_current_replies(checkpoint(decode_replies(responses)))),
    )
    assert sum("page_text#" in columns for columns in shuffle_inputs) == 1


def test_reply_json_is_parsed_once_regardless_of_filters(spark, sample_dir, explained):
    for name in ("failed_ocr_replies", "extract_score_rows"):
        assert (
            explained(PLANS[name](spark, sample_dir)).count("parseJson(concat([, body")
            == 1
        )
