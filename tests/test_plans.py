"""Test the physical plan properties that the jobs depend on at scale."""

import re

import pytest

from epitally import catalog

QUERIES = catalog.all_queries()


@pytest.fixture
def plan(spark, tiny_data, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, tiny_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_shuffles(plan_text: str) -> list[str]:
    return re.findall(r"\) Exchange\n.*\nArguments: (.*)", plan_text)


@pytest.mark.parametrize(
    "name",
    [
        "global_metrics",
        "country_metrics",
        "continent_weekly",
        "country_weekly",
        "top_countries",
    ],
)
def test_analysis_splits_each_line_once_in_jvm_and_shuffles_once(plan, name):
    plan_text = plan(name)
    assert "ReadSchema: struct<payload:binary>" in plan_text
    assert plan_text.count("split(") == 1
    assert "Python" not in plan_text
    assert len(find_shuffles(plan_text)) == 1


@pytest.mark.parametrize("name", ["parse_feed", "flatten_summary", "enrich_reports"])
def test_row_level_transformations_do_not_shuffle(plan, name):
    assert not find_shuffles(plan(name))


@pytest.mark.parametrize("name", ["report_latest_global", "report_top_countries"])
def test_report_pushes_down_folder_filter_and_avoids_global_sort(plan, name):
    plan_text = plan(name)
    assert re.search(r"PushedFilters: .*EqualTo\(folder,", plan_text)
    assert "TakeOrderedAndProject" in plan_text
    assert not find_shuffles(plan_text)


@pytest.mark.parametrize("name", ["daily_leaders", "top_countries_per_window"])
def test_rankings_apply_partial_top_n_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["check_running_totals", "country_name_history", "feed_offset_gaps"]
)
def test_ordered_operators_never_partition_by_key_alone(plan, name):
    assert all(exchange.count("#") > 1 for exchange in find_shuffles(plan(name)))


def test_versions_are_aggregated_before_shuffle_and_unused_columns_are_pruned(plan):
    plan_text = plan("week_over_week")
    columns = "report_id:bigint,country_code:string,report_time:timestamp,new_confirmed:bigint"
    assert f"ReadSchema: struct<{columns}>" in plan_text
    assert plan_text.index("partial_max(") < plan_text.index(") Exchange\n")


@pytest.mark.parametrize(
    "name", ["continent_weekly", "reporting_gaps", "daily_leaders"]
)
def test_lookup_is_broadcast_only_within_threshold(plan, configure, name):
    assert "BroadcastHashJoin" in plan(name)
    configure({"spark.sql.autoBroadcastJoinThreshold": "10"})
    assert "Broadcast" not in plan(name)
