"""Tests for the batch jobs and their CLI: outputs, reruns and failure handling."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from rentalscope import cli
from rentalscope.operators.scaling import scales_from_bounds
from rentalscope.plans import landing, serving
from rentalscope.queries import serving_sql
from rentalscope.sources import tables
from tests.support import column, documents, collect_records, run_sql


@pytest.fixture(params=["absent", "empty", "damaged", "unreachable"])
def bad_source(request, tmp_path):
    if request.param == "unreachable":
        return "nosuchstorage://rentals"
    source_dir = tmp_path / "source"
    if request.param != "absent":
        source_dir.mkdir()
    if request.param == "damaged":
        (source_dir / "part-0.parquet").write_text(
            "made up for the test: this is no Parquet file"
        )
    return str(source_dir)


def read_json_lines(directory):
    paths = sorted(Path(directory).glob("*.json"))
    return [
        json.loads(line)
        for path in paths
        for line in path.read_text().split("\n")
        if line
    ]


def test_publishes_listings_as_sorted_json_files(spark, as_if_large, odd_dir, tmp_path):
    store = serving.Listings(spark, str(tmp_path))
    assert store.publish(tables.NESTED_RENTALS.location(odd_dir))
    entries = collect_records(store.current().entries(), "position")
    for listing, sql in (
        (serving.FILM_LISTING, serving_sql.FILM_PROFILES),
        (serving.CUSTOMER_LISTING, serving_sql.CUSTOMER_PROFILES),
    ):
        profiles = run_sql(odd_dir, f"SELECT * FROM ({sql}) ORDER BY 2, 1")
        expected_records = [
            {**profile, "position": n} for n, profile in enumerate(profiles, start=1)
        ]
        assert (
            read_json_lines(f"{store.current().folder}/{listing.name}")
            == expected_records
        )
        listing_entries = [
            entry for entry in entries if entry["listing"] == listing.name
        ]
        assert [json.loads(entry["record"]) for entry in listing_entries] == profiles


@pytest.mark.parametrize("kind", [serving.Listings, serving.DocumentListings])
def test_publish_fails_gracefully_on_unreadable_source(
    spark, tmp_path, bad_source, caplog, kind
):
    store = kind(spark, str(tmp_path / "listings"))
    assert not store.publish(bad_source)
    assert "unavailable" in caplog.text
    assert store.current().entries().collect() == []


def test_publish_fails_gracefully_on_missing_connector(spark, tmp_path):
    assert not serving.DocumentListings(spark, str(tmp_path)).publish(
        source_format="no.such"
    )


def test_reloading_a_source_overwrites_only_its_partition(
    spark, small_dir, medium_dir, tmp_path
):
    exports = tables.RENTALS, tables.NESTED_RENTALS
    locations = {table.name: table.location(medium_dir) for table in exports}
    landing.load_exports(spark, locations, str(tmp_path))
    landing_df = landing.load_exports(
        spark, {"rentals": tables.RENTALS.location(small_dir)}, str(tmp_path)
    )
    row_counts = dict(landing_df.groupBy("source").count().collect())
    assert row_counts == {"rentals": 1000, "nested_rentals": 2500}


@pytest.mark.parametrize(
    ("command", "table", "written"),
    [
        ("extract", tables.RENTAL_DOCS, "films/*.parquet"),
        (
            "land --export nested_rentals",
            tables.NESTED_RENTALS,
            "source=nested_rentals/*.parquet",
        ),
        (
            "build-datasets --dataset-format parquet",
            tables.RENTAL_DOCS,
            "v*/model/*.parquet",
        ),
        ("refresh --export rental_docs", tables.RENTAL_DOCS, "version=0/*/*.parquet"),
        ("save-scalers", tables.RENTALS, "scalers/version-*/scalers.json"),
        (
            "publish-profiles",
            tables.NESTED_RENTALS,
            "listings/version-*/clientes/*.json",
        ),
        (
            "publish-document-profiles --source-option a=b",
            tables.RENTAL_DOCS,
            "listings/version-*/peliculas/*.json",
        ),
        (
            "backtest --cutoff 2024-01-01 --shards-per-wave 2",
            tables.RENTALS,
            "run-*/accuracy",
        ),
        (
            "stream --table revenue --state-partitions 2",
            tables.RENTALS,
            "daily_revenue/version=0",
        ),
    ],
)
def test_commands_write_to_output_dir_and_preserve_unrelated_files(
    small_dir, tmp_path, command, table, written
):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not the job's to remove")
    path_args = "--source", table.location(small_dir), "--output", str(tmp_path)
    assert cli.main([*command.split(), *path_args]) == 0
    assert list(tmp_path.glob(written)) and unrelated_file.exists()


@pytest.mark.parametrize("command", cli.COMMANDS, ids=lambda command: command.__name__)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out
