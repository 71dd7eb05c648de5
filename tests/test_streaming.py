"""Test that streaming results match batch results despite reordering, duplicates and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rentalscope import domain as d
from rentalscope.errors import MissingInputError
from rentalscope.operators import reports
from rentalscope.plans.serving import score_requests
from rentalscope.queries import cleaning_sql, inputs, serving_sql
from rentalscope.runtime import get_checkpoint_folder, materialize, session_settings
from rentalscope.sources import files, tables
from rentalscope.streaming.documents import CleanDocumentStream
from rentalscope.streaming.feed import Feed
from rentalscope.streaming.profiles import CustomerProfileStream, FilmProfileStream
from rentalscope.streaming.revenue import DailyRevenueStream
from rentalscope.streaming.scoring import ScoringStream
from tests.support import assert_same_rows, column, run_sql


@pytest.fixture
def deliver(odd_dir, tmp_path):
    """Stream a table through a job in descending key order, with duplicates and crash recovery."""

    def run_stream(job, table, **source_options):
        rows = pq.read_table(table.location(odd_dir)).sort_by(
            [(table.key, "descending")]
        )
        chunk_size = len(rows) // 3
        input_dir = tmp_path / "inbox"
        source = Feed(str(input_dir), files_per_batch=1, **source_options)
        input_dir.mkdir()
        pq.write_table(rows[:chunk_size], input_dir / "0.parquet")
        pq.write_table(rows[chunk_size - 9 : 2 * chunk_size], input_dir / "1.parquet")
        job.start(source).awaitTermination()

        # Delete the last commit file so the stream replays a batch whose output is already written.
        commits_dir = tmp_path / "output" / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

        pq.write_table(
            rows.take([0, chunk_size, *range(2 * chunk_size, len(rows))]),
            input_dir / "2.parquet",
        )
        job.start(source).awaitTermination()
        return job.read()

    return run_stream


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_clean_documents(spark, deliver, output, odd_dir):
    job = CleanDocumentStream(spark, output)
    cleaned_df = deliver(job, tables.RENTAL_DOCS)
    assert_same_rows(cleaned_df, run_sql(odd_dir, cleaning_sql.EXTRACT_RENTALS))
    assert_same_rows(
        job.unreadable(), run_sql(odd_dir, cleaning_sql.UNREADABLE_DOCUMENTS)
    )


def test_film_profiles(spark, deliver, output, odd_dir):
    profiles_df = deliver(FilmProfileStream(spark, output), tables.NESTED_RENTALS)
    assert_same_rows(profiles_df, run_sql(odd_dir, serving_sql.FILM_PROFILES))


def test_customer_profiles_with_bounded_deduplication_state(
    spark, deliver, output, odd_dir
):
    job = CustomerProfileStream(spark, output)
    tier_expr = f"(alquileres > 20)::INT + (alquileres > 30)::INT AS {d.LOYALTY}"
    expected = run_sql(
        odd_dir, f"SELECT *, {tier_expr} FROM ({serving_sql.CUSTOMER_PROFILES})"
    )
    assert_same_rows(
        deliver(job, tables.NESTED_RENTALS, remember_for="30 days"), expected
    )


def test_daily_revenue(spark, deliver, output, odd_dir):
    revenue_df = deliver(DailyRevenueStream(spark, output), tables.RENTALS)
    assert_same_rows(
        revenue_df,
        reports.compute_daily_revenue(inputs.rentals(spark, odd_dir), d.GENRE),
    )


def test_scoring(spark, deliver, output, odd_dir, tmp_path):
    model_path = tables.SAVED_MODELS.location(odd_dir)
    requests_path = tables.SCORE_REQUESTS.location(odd_dir)
    responses_df = deliver(
        ScoringStream(spark, output, model_path), tables.SCORE_REQUESTS
    )
    assert_same_rows(
        responses_df,
        score_requests(spark, requests_path, model_path, str(tmp_path / "batch")),
    )


def test_retry_storm_is_deduplicated_before_shuffle(spark, output, tmp_path):
    retries_df = spark.range(30_000).selectExpr(
        f"if(id < 10, id, {2**62 + 1}) rental_id", "'{}' doc"
    )
    retries_df.write.parquet(str(tmp_path / "inbox"))
    job = CleanDocumentStream(spark, output)
    query = job.start(Feed(str(tmp_path / "inbox")))
    query.awaitTermination()
    assert column(job.read(), d.RENTAL_ID) == [*range(10), 2**62 + 1]
    (state_operator,) = query.lastProgress["stateOperators"]
    assert state_operator["customMetrics"]["numDroppedDuplicateRows"] < 300


def test_small_batch_avoids_full_scan_of_film_store(spark, output):
    def make_rentals(start, end):
        film_expr = """named_struct('titulo', md5(string(id % 200000)), 'duracion', 90,
            'clasificacion', 'G', 'precio_renta', 1d, 'costo_reposicion', 9d, 'cantidad_actores', 1,
            'actores', array(named_struct('nombre_actor', md5(string(id % 100000)))))"""
        columns = (
            "id % 200000 AS id_pelicula",
            "named_struct('nombre', 'Drama') AS categoria",
        )
        return spark.range(start, end).selectExpr(
            "id AS rental_id", f"{film_expr} pelicula", *columns
        )

    def get_bytes_read():
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(fs_stats.getBytesRead() for fs_stats in statistics)

    job = FilmProfileStream(spark, output)
    job.absorb(materialize(make_rentals(0, 200_000)), 0)
    stored_bytes = sum(
        path.stat().st_size for path in Path(output).glob("[acf]*/*/*/*.parquet")
    )
    checkpoint_glob = f"{get_checkpoint_folder(spark)}/*"
    checkpoints_before = set(files.glob_paths(spark, checkpoint_glob))
    bytes_before = get_bytes_read()
    # Vectored reads would bypass the file system's statistics.
    with session_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        job.absorb(make_rentals(200_007, 200_008), 1)
    assert stored_bytes / 200 < get_bytes_read() - bytes_before < stored_bytes / 5
    assert set(files.glob_paths(spark, checkpoint_glob)) <= checkpoints_before
    changed_df = job.read().filter("popularidad_actores != 2")
    assert column(changed_df, "veces_alquilada", d.FILM_ID) == [2, 1]


def test_film_store_handles_empty_first_batch(spark, small_dir, output):
    job = FilmProfileStream(spark, output)
    job.absorb(
        tables.NESTED_RENTALS.load(spark, small_dir).filter("rental_id IS NULL"), 0
    )
    assert job.read().isEmpty()


def test_batch_updates_state_only_for_affected_customers(
    spark, small_dir, output, tmp_path
):
    rentals_df = tables.NESTED_RENTALS.load(spark, small_dir)
    input_dir = str(tmp_path / "inbox")
    job = CustomerProfileStream(spark, output)
    extra_rental_df = rentals_df.dropna(subset=d.CUSTOMER_ID).limit(1)
    for batch_df in (
        rentals_df,
        extra_rental_df.withColumn(d.RENTAL_ID, -1 - extra_rental_df[d.RENTAL_ID]),
    ):
        batch_df.write.parquet(input_dir, mode="append")
        query = job.start(Feed(input_dir))
        query.awaitTermination()
    assert [
        operator["numRowsUpdated"] for operator in query.lastProgress["stateOperators"]
    ] == [1, 1]


def test_scoring_does_not_start_without_a_model(spark, output, tmp_path):
    with pytest.raises(MissingInputError):
        ScoringStream(spark, output, str(tmp_path / "no model")).start(
            Feed(str(tmp_path))
        )
    assert not spark.streams.active
