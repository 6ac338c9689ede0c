"""End-to-end tests that chain CLI commands into typical operator workflows."""

import pytest

from shoplake.cli import STREAMING_JOBS, main, get_named_queries
from shoplake.plans.warehouse.expected_sql import SALES_PER_PRODUCT
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def run(spark, tmp_path):
    """Run a command, expanding ``@name`` to ``tmp_path/name``, and read its ``--output`` if any."""

    def run_command(command, *extra_args):
        args = [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
        main([*args, *extra_args])
        return spark.read.parquet(args[-1]) if "--output" in args else None

    return run_command


def test_business_pipeline_from_topic_to_sql(run, odd_shop, capsys):
    valid_sales_clause = (
        "FROM raw_sales WHERE sale_id IS NOT NULL AND timestamp IS NOT NULL"
    )
    expected_keys = odd_shop.sql(
        f"SELECT DISTINCT sale_id, user_id, timestamp {valid_sales_clause}"
    )
    for _ in range(2):
        run("publish --broker @topics --data", odd_shop.directory)
        run("ingest-business --broker @topics --raw @raw --checkpoint @progress --once")
    run("compact --raw @raw")
    assert "sales: compacted" in capsys.readouterr().out
    assert run("scan sales --raw @raw --output @scan").count() == 2 * len(
        odd_shop.sql(valid_sales_clause)
    )

    statement = "SELECT sale_id, user_id, timestamp FROM sales"
    for command in ("refresh", "refresh-incremental"):
        run(f"{command} --raw @raw --warehouse @{command}")
        result_df = run(
            f"sql --warehouse @{command} --output @{command}-keys", statement
        )
        assert_same_rows(result_df, expected_keys)
    assert_same_rows(
        run("route --broker @topics --root @route --output @routed", statement),
        expected_keys,
    )


def test_log_pipeline_from_topic_to_search_map_and_retention(
    run, odd_shop, capsys, tmp_path
):
    run("publish --broker @topics --log-topic web --data", odd_shop.directory)
    run(
        "ingest-logs --broker @topics --log-topic web --store @logs --checkpoint @progress --once"
    )
    run("index --store @logs --index @index")

    scan_hits_df = run("search --store @logs --hits 3 --output @scanned", "nial polsih")
    index_hits_df = run(
        "search --store @logs --hits 3 --index @index --output @indexed", "nial polsih"
    )
    assert ["nial polish" in hit.message for hit in scan_hits_df.collect()] == [
        True
    ] * 3
    assert_same_rows(index_hits_df, collect_rows(scan_hits_df))

    run(
        "watch index --broker @topics --log-topic web --state @live --once --output @terms"
    )
    run("train-lemmas --store @logs --index @live --model @model")
    options = "--store @logs --hits 3 --index @live --model @model --output @watched"
    assert_same_rows(
        run(f"search {options}", "nial polsih"), collect_rows(scan_hits_df)
    )

    assert not run(
        "map --store @logs --keyword blush --browser Opera --output @before"
    ).isEmpty()
    run("expire --store @logs --prefix we --days 2 --as-of 2999-01-01 --backup @saved")
    assert run("map --store @logs --output @after").isEmpty()

    capsys.readouterr()
    run("obsolete @logs")
    assert capsys.readouterr().out.split() == sorted(
        map(str, tmp_path.glob("logs/*/*/*"))
    )

    run("restore --store @logs --backup @saved")
    assert not run("map --store @logs --output @restored").isEmpty()


def test_every_streaming_job_produces_output_from_topics(run, odd_shop):
    run("publish --broker @topics --data", odd_shop.directory)
    for job in STREAMING_JOBS:
        options = f"--broker @topics --state @{job} --once --search blush --output @{job}-result"
        assert not run(f"watch {job} {options}").isEmpty()


def test_named_query_matches_sql(run, odd_shop):
    result_df = run(
        f"query sales_by_product --data {odd_shop.directory} --output @result"
    )
    odd_shop.assert_matches(result_df, SALES_PER_PRODUCT)


def test_every_named_query_has_docstring():
    assert all(query.__doc__ for query in get_named_queries().values())
