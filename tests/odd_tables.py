"""Derives hostile source tables from ordinary ones. All damage here is made up for the tests."""

import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    "",
    " ",
    "None",
    "NA",
    "null",
    "007",
    " padded ",
    "a,b",
    '"',
    '""',
    'say "hi", twice',
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "crlf\r\nbreak",
    "return\r",
    "\n",
    "tab\t",
    "#hash",
    "nul\x00byte",
    "﻿mark",
    "Acción",
    "￮",
    "🎬",
    "x" * 5000,
]

EDGE_CASE_DOCUMENTS = [
    *[
        json.dumps({"pelicula_titulo": text, "pelicula_actores": [text]})
        for text in EDGE_CASE_TEXTS
    ],
    '{"cliente": "not an object", "pelicula": [1], "tiempo": 3, "dimensiones": null}',
    '{"ingreso": "true", "duracion_alquiler": 1e30, "pelicula_duracion": false}',
    '{"ingreso": {"$numberDecimal": "1,5", "note": "x"}, "tiempo_fecha": {"$oid": "2024-01-01"}}',
    '{"id_cliente": "{\\"$oid\\":\\"text\\"}", "pelicula_precio_renta": "1e999"}',
    '{"pelicula_actores": [{"nombre_actor": 7, "nombre": "A"}, {"nombre": 8}, ["B"], "12"]}',
    '{"tiempo_fecha": "2024-09-08T00:30:00.000001Z"}',
    '{"ingreso": 1} and more',
    '{"ingreso": 1}{"ingreso": 2}',
    ' \n{"ingreso": 3}\n',
    '"text"',
    "12",
]

EDGE_CASE_BODIES = [
    "{}",
    '{"ingreso": 1e38, "duracion_alquiler": -1e38}',
    '{"ingreso": "true"}',
    '{"ingreso": false, "genero": true, "clasificacion": {"a": 1}}',
    '{"ingreso": {"$numberLong": "3"}}',
    '{"genero": {}}',
    '{"genero": "[]", "clasificacion": 7}',
    '{"ingreso": "1e999"}',
    '{"ingreso": 1} trailing',
    None,
]


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Write an edge-case version of every table in ``source_dir`` to ``target_dir``."""
    rng = random.Random(7)

    def rewrite_table(name, transform):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = transform(table.to_pylist())
        rng.shuffle(rows)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            part_table = pa.Table.from_pylist(rows[part::3], table.schema)
            pq.write_table(part_table, table_dir / f"part-{part}.parquet")

    def skew_and_corrupt(*skewed_columns):
        def transform(rows):
            for column in skewed_columns:
                hot_value = next(row[column] for row in rows if row[column])
                for row in rng.sample(rows, len(rows) * 2 // 5):
                    row[column] = hot_value
            for row in rows:
                row.update(
                    {column: None for column in list(row)[2:] if rng.random() < 0.08}
                )
                if rng.random() < 0.03:
                    row["ingreso"] = rng.choice([math.nan, math.inf, -math.inf, -0.0])
            return rows

        return transform

    def append_with_duplicates(key_column, column, values):
        def transform(rows):
            new_rows = [
                {**rows[0], key_column: -n, column: value}
                for n, value in enumerate(values)
            ]
            return rows + new_rows + new_rows + rows[::5]

        return transform

    skewed_rental_columns = (
        "cliente_nombre_completo",
        "pelicula_titulo",
        "categoria_nombre",
        "pelicula_actores",
    )
    rewrite_table("rentals", skew_and_corrupt(*skewed_rental_columns))
    rewrite_table("nested_rentals", skew_and_corrupt("id_cliente", "id_pelicula"))
    documents = EDGE_CASE_DOCUMENTS + [_make_fuzzed_document(rng) for _ in range(400)]
    rewrite_table("rental_docs", append_with_duplicates("rental_id", "doc", documents))
    rewrite_table(
        "score_requests", append_with_duplicates("request_id", "body", EDGE_CASE_BODIES)
    )
    rewrite_table("form_requests", lambda rows: rows + rows[::3])
    rewrite_table(
        "saved_models", lambda rows: [_make_permuted_model(row, rng) for row in rows]
    )


def _make_fuzzed_document(rng: random.Random) -> str:
    """Return a JSON document with numeric and date fields fuzzed from plausible fragments."""

    def fuzz_number() -> str:
        fragments = [*"1250..,, $€-+d\t", "Euro"]
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    date_part = f"2023-{rng.randint(1, 13):02}-{rng.randint(27, 31)}"
    time_part = rng.choice(["", "T23:59:59", " 24:00:00", "T12:60:00"])
    timestamp = date_part + time_part + rng.choice(["", "", ".5", "Z", ".123456Z", " "])
    fields = "ingreso", "pelicula_duracion", "duracion_alquiler"
    return json.dumps(
        {"tiempo_fecha": timestamp, **{field: fuzz_number() for field in fields}}
    )


def _make_permuted_model(model: dict, rng: random.Random) -> dict:
    """Return a renumbered copy of the model with shuffled inputs and heads and jittered scaling."""
    inputs = [
        {**spec, "center": spec["center"] + rng.random() / 4}
        for spec in model["inputs"]
    ]
    permutation = rng.sample(range(len(inputs)), len(inputs))
    first_layer, *other_layers = model["layers"]
    return {
        **model,
        "model_no": (model["model_no"] + 1) % 5 * 10,
        "inputs": [inputs[index] for index in permutation],
        "layers": [
            {
                **first_layer,
                "kernel": [first_layer["kernel"][index] for index in permutation],
            },
            *other_layers,
        ],
        "heads": rng.sample(model["heads"], len(model["heads"])),
    }
