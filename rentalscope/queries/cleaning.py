"""Queries that turn raw documents and typed exports into clean rentals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalscope import domain as d
from rentalscope.operators import catalog, cleaning
from rentalscope.operators.encoding import format_cast_names
from rentalscope.plans import extraction, landing
from rentalscope.queries import inputs
from rentalscope.runtime import new_scratch_folder
from rentalscope.sources import tables


def _clean_document_fields(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    fields = {name: cleaning.RENTAL_FIELDS[name] for name in names}
    return cleaning.unify_documents(inputs.documents(spark, data_dir), fields)


def _run_extraction(spark: SparkSession, data_dir: str) -> extraction.Extraction:
    source = tables.RENTAL_DOCS.location(data_dir)
    return extraction.extract(spark, source, new_scratch_folder(spark, "extraction"))


def extract_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extraction job and return the clean rentals that it wrote."""
    return _run_extraction(spark, data_dir).read()


def extraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extraction job and return the size of each table that it wrote."""
    return _run_extraction(spark, data_dir).summary()


def resolve_entity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each document's customer, film and title to a name, falling back to a string id."""
    return _clean_document_fields(spark, data_dir, d.CUSTOMER, d.FILM, d.TITLE)


def clean_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document's revenue, handling symbols and separators. Invalid values become 0."""
    return _clean_document_fields(spark, data_dir, d.REVENUE)


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document's rental timestamp: the default date if missing, null if unparseable."""
    return _clean_document_fields(spark, data_dir, d.RENTED_AT)


def clean_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse film length, price, rental days, replacement cost and cast size, or 0 if invalid."""
    return _clean_document_fields(
        spark,
        data_dir,
        d.LENGTH,
        d.PRICE,
        d.RENTAL_DAYS,
        d.REPLACEMENT_COST,
        d.CAST_SIZE,
    )


def normalize_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cast as a sorted array of names and as a single string."""
    casts = _clean_document_fields(spark, data_dir, d.CAST)
    return casts.withColumn("actors_text", format_cast_names(F.col(d.CAST)))


def film_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each film in the documents with its first-seen title and genre, numbered by title."""
    fields_df = cleaning.read_fields(
        inputs.documents(spark, data_dir), catalog.CATALOG_FIELDS
    )
    return catalog.film_catalog(fields_df)


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer in the documents, numbered by name."""
    fields_df = cleaning.read_fields(
        inputs.documents(spark, data_dir), catalog.DIRECTORY_FIELDS
    )
    return catalog.customer_directory(fields_df)


def field_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each source path supplied a clean column, and the invalid values dropped."""
    return cleaning.audit_field_sources(inputs.documents(spark, data_dir))


def clean_typed_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat export in the clean schema, keeping all rows and filling all nulls."""
    return inputs.rentals(spark, data_dir)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three clean rentals in the order they were stored."""
    return extraction.preview(inputs.rentals(spark, data_dir))


def unify_rental_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three exports into one clean table and return it."""
    locations = {
        name: table.location(data_dir) for name, table in landing.EXPORTS.items()
    }
    return landing.load_exports(spark, locations, new_scratch_folder(spark, "landing"))
