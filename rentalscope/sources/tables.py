"""Source table definitions with explicit schemas, for batch and streaming reads."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rentalscope.domain import RENTAL_ID, REQUEST_ID
from rentalscope.runtime import spread
from rentalscope.sources import files

JSON_LINES = "json"

_CORRUPT_RECORD_COLUMN = "_damaged_line"


@dataclass(frozen=True)
class Table:
    """A source table with an explicit schema.

    ``payload`` names the column that holds raw JSON, if any. Such tables are expensive to parse
    per row. When one is read from JSON Lines, each corrupt record becomes a row with a null key
    and the raw line as its payload, so that jobs can quarantine it.
    """

    name: str
    key: str
    schema: str
    payload: str | None = None

    def location(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``, the root folder of the source tables."""
        return f"{data_dir}/{self.name}.parquet"

    def read(
        self,
        spark: SparkSession,
        location: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read the table at ``location`` as Parquet, JSON Lines or any other Spark file format."""
        files.require_exists(spark, location, f"{self.name} source")
        df = self._load(spark.read.options(**options or {}), location, file_format)
        return spread(df, keys=()) if self.payload else df

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its default path under ``data_dir``."""
        return self.read(spark, self.location(data_dir))

    def stream(
        self,
        spark: SparkSession,
        input_dir: str,
        file_format: str = "parquet",
        max_files_per_trigger: int | None = None,
    ) -> DataFrame:
        """Return a streaming DataFrame of the files arriving in ``input_dir`` or its subfolders."""
        reader = spark.readStream.option("recursiveFileLookup", True)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return self._load(reader, input_dir, file_format)

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        location: str,
        file_format: str,
    ) -> DataFrame:
        if file_format != JSON_LINES or not self.payload:
            return reader.load(location, file_format, self.schema)
        schema = (
            f"{self.key} bigint, {self.payload} string, {_CORRUPT_RECORD_COLUMN} string"
        )
        return reader.load(
            location,
            JSON_LINES,
            schema,
            columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        ).select(
            F.when(F.col(_CORRUPT_RECORD_COLUMN).isNull(), F.col(self.key)).alias(
                self.key
            ),
            F.coalesce(_CORRUPT_RECORD_COLUMN, self.payload).alias(self.payload),
        )


RENTALS = Table(
    "rentals",
    RENTAL_ID,
    """rental_id bigint, stored_at timestamp, id_cliente bigint, cliente_nombre_completo string,
    id_pelicula bigint, pelicula_titulo string, categoria_nombre string, ingreso double,
    tiempo_fecha timestamp_ntz, pelicula_duracion int, pelicula_precio_renta double,
    pelicula_clasificacion string, duracion_alquiler int, pelicula_costo_reposicion double,
    pelicula_actores array<string>, pelicula_cantidad_actores int""",
)
NESTED_RENTALS = Table(
    "nested_rentals",
    RENTAL_ID,
    """rental_id bigint, stored_at timestamp, id_cliente bigint, id_pelicula bigint,
    cliente struct<nombre_completo string, nombre string>,
    pelicula struct<titulo string, duracion int, clasificacion string, precio_renta double,
        costo_reposicion double, cantidad_actores int,
        actores array<struct<nombre_actor string, nombre string>>>,
    categoria struct<nombre string>, tiempo struct<fecha timestamp_ntz>,
    ingreso double, duracion_alquiler int""",
)
RENTAL_DOCS = Table(
    "rental_docs",
    RENTAL_ID,
    "rental_id bigint, stored_at timestamp, doc string",
    payload="doc",
)
SCORE_REQUESTS = Table(
    "score_requests",
    REQUEST_ID,
    "request_id bigint, received_at timestamp, body string",
    payload="body",
)
FORM_REQUESTS = Table(
    "form_requests",
    REQUEST_ID,
    """request_id bigint, received_at timestamp, id_cliente bigint, id_pelicula bigint,
    ingreso double, duracion_alquiler int""",
)
SAVED_MODELS = Table(
    "saved_models",
    "model_no",
    """model_no bigint, model_name string,
    inputs array<struct<feature string, center double, spread double>>,
    layers array<struct<kernel array<array<float>>, bias array<float>, gamma array<float>,
        beta array<float>, moving_mean array<float>, moving_variance array<float>>>,
    heads array<struct<task string, kernel array<array<float>>, bias array<float>>>""",
)
