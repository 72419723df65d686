"""Test that the CLI dispatches to jobs and passes their parameters."""

import pytest

from rainshed import cli
from rainshed.sources.store import Table
from rainshed.streaming import messages
from tests.comparison import assert_results_equal
from tests.rows import listed, polygon, rectangle


@pytest.fixture
def places(odd, store):
    return ["--inputs", odd.inputs.folder, "--store", store.root]


def test_query_is_written_as_parquet(spark, odd, tmp_path):
    cli.main(
        [
            "query",
            "area_listing",
            "--inputs",
            odd.inputs.folder,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_results_equal(
        spark.read.parquet(str(tmp_path / "out")), odd.expected("area_listing")
    )


def test_job_options(spark, places, tmp_path):
    options = "--area-ids 4 --period 2020-01-01..2020-06-30 --constellations sentinel-2 --predictor majority"
    cli.main(["water", *places, *options.split(), "--output", str(tmp_path / "out")])
    events_df = spark.read.parquet(str(tmp_path / "out")).selectExpr(
        "aoi_id", "constellation", "year(event_date)"
    )
    assert listed(events_df.distinct()) == [(4, "sentinel-2", 2020)]


def test_region_is_read_from_file(places, tmp_path, capsys):
    (tmp_path / "region.json").write_text(polygon(rectangle(0, -2, 1, -1)))
    cli.main(["campaign", *places, "--region", str(tmp_path / "region.json")])
    stdout = capsys.readouterr().out
    assert "\n|11 " in stdout and "\n|2 " not in stdout


def test_stream_processes_all_available_data(odd, store, places):
    cli.main(["stream-message-rates", *places])
    assert_results_equal(
        messages.hourly_rates(store), odd.expected("stream_message_rates")
    )


def test_compaction_merges_directories_and_preserves_rows(
    spark, store, tmp_path, capsys
):
    table = Table("readings", partition_by=("site",))
    for level in range(3):
        with store.transaction() as txn:
            txn.append(
                table, spark.createDataFrame([(1, level)], "site int, level int")
            )
    cli.main(["compact", "--store", store.root, "--table", "readings"])
    assert "|readings|1|3|" in capsys.readouterr().out.replace(" ", "")
    cli.main(
        [
            "read",
            "--store",
            store.root,
            "--table",
            "readings",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert listed(spark.read.parquet(str(tmp_path / "out"))) == [(1, 0), (1, 1), (1, 2)]


@pytest.mark.parametrize(
    "options", ["water --skip 3", "water --period 2021-01-01..2020-01-01", "nothing"]
)
def test_invalid_options_are_rejected(options):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            [*options.split(), "--inputs", "a", "--store", "b"]
        )
