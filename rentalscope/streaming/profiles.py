"""Streaming jobs that incrementally update film and customer profiles.

The cost of a micro-batch scales with the rows it changes, not the table size. Counts and first-seen
values merge in any order, so a late-arriving rental with a lower id still sets the first-seen values.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentalscope import domain as d
from rentalscope.functions import labels
from rentalscope.operators import profiles
from rentalscope.operators.history import ACTOR
from rentalscope.runtime import run_concurrently, materialize, scratch_space
from rentalscope.sources.tables import NESTED_RENTALS
from rentalscope.sources.versioned import (
    MergeRule,
    VersionedTable,
    distinct_rows,
    keep_latest_by,
)
from rentalscope.streaming.feed import Feed, foreach_batch_writer


@dataclass(frozen=True)
class CustomerProfileStream:
    """Maintains each customer's profile and loyalty tier in ``output``.

    Running aggregates are held in keyed state, so a micro-batch updates only the customers in it.
    """

    spark: SparkSession
    output: str

    @property
    def table(self) -> VersionedTable:
        """The versioned table of customer profiles."""
        schema = f"{profiles.CUSTOMER_PROFILE_SCHEMA}, {d.LOYALTY} int"
        path = f"{self.output}/profiles"
        return VersionedTable(self.spark, path, keep_latest_by(d.CUSTOMER_ID), schema)

    def start(self, source: Feed) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists."""
        columns = d.RENTAL_ID, d.CUSTOMER_ID, "cliente", "categoria"
        rentals = source.once_each(
            source.read(self.spark, NESTED_RENTALS).select(*columns), d.RENTAL_ID
        )
        return source.start(
            self.spark,
            foreach_batch_writer(
                profiles.build_customer_profiles(rentals), self._upsert
            ),
            self.output,
        )

    def read(self) -> DataFrame:
        """Return the current customer profiles."""
        return self.table.read()

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        tier = labels.loyalty(F.col("alquileres"))
        self.table.commit(batch_id, updates_df.withColumn(d.LOYALTY, tier))


@dataclass(frozen=True)
class FilmProfileStream:
    """Maintains each film's profile in ``output``.

    A rental also changes the cast popularity of every other film that shares one of its actors.
    An actor-to-film index finds those films, and the aggregates are bucketed by key, so a
    micro-batch reads only the row groups containing the affected films and their casts.
    """

    spark: SparkSession
    output: str

    @property
    def table(self) -> VersionedTable:
        """The versioned table of film profiles."""
        path = f"{self.output}/profiles"
        schema = profiles.FILM_PROFILE_SCHEMA
        return VersionedTable(self.spark, path, keep_latest_by(d.FILM_ID), schema)

    def start(self, source: Feed) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists."""
        columns = d.RENTAL_ID, d.FILM_ID, "pelicula", "categoria"
        rentals = source.once_each(
            source.read(self.spark, NESTED_RENTALS).select(*columns), d.RENTAL_ID
        )
        return source.start(
            self.spark, foreach_batch_writer(rentals, self.absorb), self.output
        )

    def read(self) -> DataFrame:
        """Return the current film profiles."""
        return self.table.read()

    def absorb(self, rentals: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of new, deduplicated rentals into the profiles. Replays are idempotent."""
        spark = rentals.sparkSession

        def commit_to_table(
            name: str, df: DataFrame, merge_rule: MergeRule, key: str
        ) -> VersionedTable:
            path = f"{self.output}/{name}"
            table = VersionedTable(spark, path, merge_rule, df.schema, lookup_key=key)
            table.commit(batch_id, df)
            return table

        film_aggs = profiles.aggregate_films(rentals)
        actor_aggs = profiles.aggregate_actors(rentals)
        # The index may link an actor to a film whose first-seen cast differs, which only costs a recompute.
        film_actor_pairs = profiles.explode_film_cast(film_aggs).distinct()
        films_table, actors_table, credits_table = run_concurrently(
            spark,
            partial(
                commit_to_table,
                "films",
                film_aggs,
                profiles.merge_film_tallies,
                d.FILM_ID,
            ),
            partial(
                commit_to_table,
                "actors",
                actor_aggs,
                profiles.merge_actor_tallies,
                ACTOR,
            ),
            partial(commit_to_table, "credits", film_actor_pairs, distinct_rows, ACTOR),
        )
        related_film_ids = credits_table.read(actor_aggs.select(ACTOR)).select(
            d.FILM_ID
        )
        with scratch_space(spark) as scratch:
            affected_ids = materialize(
                film_aggs.select(d.FILM_ID).union(related_film_ids).distinct(), scratch
            )
            affected_films = materialize(films_table.read(affected_ids), scratch)
            cast_aggs = actors_table.read(
                profiles.explode_film_cast(affected_films).select(ACTOR).distinct()
            )
            self.table.commit(
                batch_id,
                profiles.finalize_film_profiles(affected_films, cast_aggs, scratch),
            )
