"""A small data folder full of awkward rows. All of it, the damaged lines included, is made up for the tests.

A third of the training rows are one flood, a third of the test rows are copies of one connection, and
one host takes a third of the rest.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from outskirts.schema import CONNECTION_SCHEMA, RECORD_SCHEMA
from tests.brute_force import FeatureSpace, run_lloyd

INT_COLUMNS = [
    field.name for field in RECORD_SCHEMA if field.dataType.simpleString() == "int"
]
RATE_COLUMNS = [
    field.name for field in RECORD_SCHEMA if field.dataType.simpleString() == "double"
]
EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "Web",
        "web ",
        " web",
        "a|b",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        "it's",
    ),
    *("#hash", "null", "x" * 5000, "café", "café", "～", "\U0001f600"),
    *("two\nlines", "two\r\nlines", "return\r", "tab\t"),
]
EDGE_CASE_CELLS = [
    *(
        "",
        '""',
        "n/a",
        "3.5",
        " 7",
        "7 ",
        "+7",
        "-0",
        "007",
        "2147483648",
        "-2147483648",
        "1e3",
        "1d",
        "0x10",
        "0x1p3",
    ),
    *(
        "٧",
        "NaN",
        "nan",
        "Inf",
        "-Inf",
        "+Inf",
        "Infinity",
        "1e999",
        ".5",
        "5.",
        ".",
        "-",
        "1.2.3",
        '"4"',
        '"1,5"',
    ),
]


def record(rng: Random) -> dict:
    row: dict = {
        name: rng.choice([0, 0, 0, 1, rng.randrange(50)]) for name in INT_COLUMNS
    }
    row |= {name: rng.choice([0.0, -0.0, 1.0, rng.random()]) for name in RATE_COLUMNS}
    return row | {
        "protocol_type": rng.choice(["tcp", "tcp", "udp", "icmp"]),
        "service": rng.choice(
            ["web", "web", "mail", "dns", f"service{rng.randrange(22)}"]
        ),
        "flag": rng.choice(["done", "done", "refused"]),
        "src_bytes": int(rng.lognormvariate(6, 2)),
        "dst_bytes": int(rng.lognormvariate(9, 2)),
        "num_outbound_cmds": 0,
        "srv_diff_host_rate": 0.1,
        "label": rng.choice(
            [
                "benign",
                "benign",
                "benign",
                "scan",
                "flood",
                "Benign",
                "unknown",
                "",
                None,
            ]
        ),
    }


def connections(
    rng: Random, num_rows: int, start_id: int, start_date: datetime, days: int
) -> list[dict]:
    edge_cases = [
        *(
            {name: text}
            for text in EDGE_CASE_STRINGS
            for name in ("service", "service", "label")
        ),
        *({name: None} for name in (*RECORD_SCHEMA.names, "host_id", "started_at")),
        *(
            {rng.choice(RATE_COLUMNS): value}
            for value in (math.nan, math.inf, -math.inf, 5e-324, 1 / 3)
        ),
        *(
            {"src_bytes": 2**31 - 1},
            {"dst_bytes": -(2**31)},
            {"flag": "DONE", "protocol_type": ""},
        ),
        dict.fromkeys(RECORD_SCHEMA.names),
    ]
    rows = []
    for i in range(num_rows):
        day = rng.choice([day for day in range(days) if day != 3])
        received_at = start_date + timedelta(days=day, minutes=5 * rng.randrange(40))
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(0),
                timedelta(microseconds=-1),
                timedelta(days=day),
            ]
        )
        host_id = rng.choice([7, rng.randrange(5), rng.randrange(120)])
        ids = {"conn_id": start_id + 3 * i, "host_id": host_id}
        timestamps = {"started_at": received_at - delay, "received_at": received_at}
        rows.append(
            ids
            | timestamps
            | record(rng)
            | (edge_cases[i] if i < len(edge_cases) else {})
        )
    return rows


def line(row: dict) -> str:
    def format_cell(value: object) -> str:
        text = {"None": "", "nan": "NaN", "inf": "Inf", "-inf": "-Inf"}.get(
            repr(value), str(value)
        )
        text = text.replace("\n", " ").replace("\r", " ")
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    return ",".join(format_cell(row[name]) for name in RECORD_SCHEMA.names)


def lines(rng: Random, rows: list[dict]) -> list[dict]:
    valid_line = line(record(rng))
    cells = valid_line.split(",")
    malformed_lines = [
        *(
            "",
            "   ",
            "\t",
            ",",
            "," * 41,
            "," * 30_000,
            "#comment",
            "noise " * 3000,
            ",".join(RECORD_SCHEMA.names),
        ),
        *(
            valid_line + ",extra",
            valid_line + valid_line,
            valid_line.replace(",", ";"),
            *(",".join(cells[:n]) for n in (1, 3, 40, 41)),
        ),
        *(
            ",".join([*cells[:i], cell, *cells[i + 1 :]])
            for cell in EDGE_CASE_CELLS
            for i in (0, 2, 24)
        ),
    ]
    dated_lines = [(row["received_at"].date(), line(row)) for row in rows]
    dated_lines += [(rng.choice(dated_lines)[0], text) for text in malformed_lines]
    file_names = ["tap.csv"] * 60 + [
        "TAP.csv",
        "_hidden",
        ".hidden",
        "packed.gz",
        "../up.csv",
        "a b*[c].csv",
        "",
    ]
    return [
        {
            "line_id": line_id,
            "folder_date": day,
            "file_name": rng.choice(file_names),
            "line": text,
        }
        for line_id, (day, text) in enumerate(dated_lines)
    ]


def models(rng: Random) -> list[dict]:
    model_rows = []
    for model_names in ([f"k{k}" for k in range(20, 101, 10)], ["old_k40"]):
        train = [record(rng) for _ in range(400)]
        train += [
            record(rng) | {"service": text}
            for text in rng.sample([*EDGE_CASE_STRINGS, "retired"], 12)
        ]
        space = FeatureSpace.fitted(train)
        vectors = space.vectors(train)
        for name in model_names:
            centers, _ = run_lloyd(vectors, vectors[: int(name.partition("k")[2]) - 2])
            centers += np.random.default_rng(1).normal(0, 0.01, centers.shape)
            duplicate_center = centers[2]
            outlier_center = centers[0] + 1e4
            model_rows.append(
                {"model_name": name, "technique": f"K-means {name}"}
                | {f"{column}s": values for column, values in space.lists.items()}
                | {
                    "stds": list(space.stds),
                    "centers": [*centers, duplicate_center, outlier_center],
                }
            )
    return model_rows


def make_line_items(rng: Random) -> list[dict]:
    return [
        {
            "l_orderkey": rng.randrange(-50, 300),
            "l_quantity": rng.choice([None, math.nan, *range(1, 50)]),
            "l_extendedprice": rng.uniform(900, 100_000),
            "l_discount": rng.randrange(11) / 100,
            "l_tax": 0.05,
            "l_returnflag": rng.choice([*"ANR" * 20, None, f"rare{i}"]),
            "l_linestatus": rng.choice("OF"),
        }
        for i in range(900)
    ]


def embeddings(rng: Random) -> list[dict]:
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(300)]
    invalid_vectors = [None, [], vectors[0][:63], [*vectors[0], 1.0]]
    invalid_vectors += [
        [value, *vectors[0][1:]] for value in (None, math.nan, math.inf)
    ]
    vectors += [
        vector
        for vector in [*invalid_vectors, vectors[0], vectors[0]]
        for _ in range(5)
    ]
    return [
        {"vec_id": vec_id, "embedding": vector, "label": 0}
        for vec_id, vector in enumerate(vectors)
    ]


def events(rng: Random) -> list[dict]:
    event_types = [*["click", "view"] * 40, None, *EDGE_CASE_STRINGS[:12], "two\nlines"]
    return [
        {
            "event_id": i // 2,
            "ts": rng.choice(
                [None, *(datetime(2024, 1, day, microsecond=i) for day in range(5, 25))]
            ),
            "user_id": rng.choice([None, 1, 2]),
            "event_type": rng.choice([*event_types, f"rare{i}"]),
            "value": rng.choice(
                [*[rng.expovariate(0.02)] * 30, None, math.nan, -math.inf]
            ),
            "props": rng.choice([None, '{"k": 1, "v": "a,b"}', *EDGE_CASE_STRINGS]),
        }
        for i in range(900)
    ]


def write_tables(output_dir: Path) -> None:
    rng = Random(7)
    train = connections(rng, 800, 1, datetime(2024, 1, 18), days=10)
    train += connections(rng, 200, 5000, datetime(2024, 2, 19), days=3)
    train += [train[500] | {"conn_id": 10_000 + i} for i in range(500)]
    test = connections(rng, 700, 50_000, datetime(2024, 2, 22), days=11)
    test += [
        row
        | {name: train_row[name] for name in RECORD_SCHEMA.names}
        | {"conn_id": -row["conn_id"]}
        for row, train_row in zip(test[::4], train)
    ]
    test = [
        row | {"hot": 900, "num_outbound_cmds": 3} if i % 4 == 1 else row
        for i, row in enumerate(test)
    ]
    test += rng.sample(test, 40) + [test[301]] * 450
    tables = {
        "train_connections": pa.Table.from_pylist(
            train, to_arrow_schema(CONNECTION_SCHEMA)
        ),
        "test_connections": pa.Table.from_pylist(
            test, to_arrow_schema(CONNECTION_SCHEMA)
        ),
        "train_lines": pa.Table.from_pylist(lines(rng, train)),
        "test_lines": pa.Table.from_pylist(lines(rng, test)),
        "saved_models": pa.Table.from_pylist(models(rng)),
        "lineitem": pa.Table.from_pylist(make_line_items(rng)),
        "embeddings": pa.Table.from_pylist(embeddings(rng)),
        "events": pa.Table.from_pylist(events(rng)),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def write_unscorable_tables(source_dir: Path, output_dir: Path) -> None:
    """Write a subset with all models, no training rows, only unscorable test rows, and only blank lines."""
    table_filters = {
        "saved_models": None,
        "train_connections": pc.field("conn_id").is_null(),
        "test_connections": pc.field("duration").is_null(),
        "test_lines": pc.field("line") == "",
    }
    for name, condition in table_filters.items():
        pq.write_table(
            pq.read_table(source_dir / f"{name}.parquet", filters=condition),
            output_dir / f"{name}.parquet",
        )
