"""Test that streaming results match batch results regardless of micro-batch boundaries."""

from collections import Counter, defaultdict

import pytest

from ballotmill.jobs.streams import (
    FormVerdicts,
    ResultTable,
    stream_form_verdicts,
    stream_ocr_health,
    stream_party_totals,
    stream_waiting_forms,
)
from ballotmill.vocabulary import LIST
from tests.plain import forms
from tests.support import assert_same_rows, df_from_columns, collect_sorted


def test_ocr_health_counts_each_reply_once_by_event_hour(spark, data_dir, tables):
    counts_by_hour = defaultdict(Counter)
    for reply in forms.decode_replies(tables["ocr_responses"]):
        counts = counts_by_hour[
            reply["answered_at"].replace(minute=0, second=0, microsecond=0)
        ]
        counts.update(
            ["replies", reply["outcome"].replace("error", "errors")],
            throttled=int(reply["http_status"] == 429),
        )
    result = stream_ocr_health(spark, data_dir)
    assert_same_rows(
        result,
        [
            {name: totals[name] for name in result.columns} | {"hour_start": hour}
            for hour, totals in counts_by_hour.items()
        ],
    )


def test_form_verdicts_match_batch_digitizing(spark, data_dir, tables):
    assert_same_rows(
        stream_form_verdicts(spark, data_dir), forms.digitize_forms(tables)
    )


def test_state_store_tracks_incomplete_forms(spark, data_dir, tables, tmp_path):
    expected = [
        form
        | {
            "held_pages": list(form["pages"]),
            "missing_pages": [
                page
                for page in range(1, form["needed_pages"] + 1)
                if page not in form["pages"]
            ],
            "held_responses": [
                reply["response_id"] for reply in form["pages"].values()
            ],
            "last_held_at": max(
                (reply["answered_at"] for reply in form["pages"].values()), default=None
            ),
        }
        for form in forms.read_forms(tables)
        if len(form["pages"]) < form["needed_pages"]
        and (form["election_type"] == LIST or form["lines"])
    ]
    assert_same_rows(stream_waiting_forms(spark, data_dir, str(tmp_path)), expected)
    assert_same_rows(
        FormVerdicts(spark, str(tmp_path)).read(), forms.digitize_forms(tables)
    )
    assert list(tmp_path.rglob("3.changelog")) and not list(tmp_path.rglob("*.delta"))


def test_upserts_are_correct_after_replay_and_compaction(spark, tmp_path):
    table = ResultTable(spark, str(tmp_path), ["key"], compact_after=2)
    expected = {}
    for batch_id, rows in (
        (0, {"a": 1, "b": 1}),
        (1, {"a": 2}),
        (1, {"a": 2}),
        (2, {"c": 3, "a": 0}),
    ):
        table.upsert(
            df_from_columns(spark, key=list(rows), value=list(rows.values())), batch_id
        )
        expected |= rows
        assert collect_sorted(table.read(), "key", "value") == sorted(expected.items())


def test_accumulate_is_idempotent_on_batch_replay(spark, empty_dir, tmp_path):
    for batch_id, total in ((0, 5), (0, 5), (1, 10), (1, 10)):
        table = ResultTable(spark, str(tmp_path), ["key"])
        table.accumulate(df_from_columns(spark, key=["a"], value=[5]), batch_id)
        assert collect_sorted(table.read(), "key", "value") == [("a", total)]
    with pytest.raises(FileExistsError, match="replay into a new folder"):
        stream_party_totals(spark, empty_dir, str(tmp_path))
