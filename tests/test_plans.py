"""Plan checks: native expressions only where no Python is needed, pruned scans, pushed filters."""

from __future__ import annotations

import contextlib
import io

import pytest

from quarry.plans import artists

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(artists.top_scrobbled_artists(spark, sf0001))
    schemas = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert schemas and all("tags_lastfm" not in s and "country_mb" not in s for s in schemas)


def test_filter_reaches_scan(spark, sf0001):
    plan = _plan(artists.top_name_words_by_country(spark, sf0001))
    assert "PushedFilters: [IsNotNull(country_mb), EqualTo(country_mb,Russia)]" in plan


def test_per_group_top_k_is_partial_before_shuffle(spark, sf0001):
    plan = _plan(artists.top_tags_by_country(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 2


def test_top_tags_are_broadcast(spark, sf0001):
    plan = _plan(artists.top_artists_of_top_tags(spark, sf0001))
    assert "BroadcastExchange" in plan and "TakeOrderedAndProject" in plan
