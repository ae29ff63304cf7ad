"""Copies of the small test tables with synthetic edge-case values injected."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TABLES

NON_NULL_COLUMNS = {"row_id", "response_application", "model_id", "family", "scored_at"}

_EDGE_CASE_VALUES = {
    pa.string(): [
        None,
        "",
        " ",
        "nan",
        "NULL",
        "-9999",
        " 42 ",
        "+7.",
        ".5e1",
        "-0",
        "1e999",
        "1d",
    ]
    + [
        "0x1p3",
        "12\n",
        "\t3",
        "٤٢",
        "é",
        "é",
        "￿",
        "😀",
        'a,"b"\\',
        "Own",
        "own ",
        "`",
    ],
    pa.float64(): [None, math.nan, math.inf, -math.inf, -0.0, 0.0, -9999.0],
    pa.int32(): [None, -1, 0],
    pa.int64(): [None, -1, 0],
}


def write_edge_case_tables(source: Path, target: Path) -> None:
    """Copy the tables, adding edge cases, negative keys, a hot route (a third of rows) and many duplicates."""
    rng = random.Random(5)
    for name in TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        records = table.to_pylist()
        for record in records:
            if "row_id" in record and record["row_id"] % 3 == 0:
                record["row_id"] = -record["row_id"]
            if "route_id" in record and rng.random() < 1 / 3:
                record["route_id"] = 7
            if name.startswith(("campaign", "candidate")):
                _inject_edge_cases(record, table.schema, rng)
        if name == "candidate_scores":
            duplicate = next(
                r
                for r in records
                if r["campaign"] == "B" and 0 < (r["prediction"] or 0) < 1
            )
            records += [duplicate] * (len(records) // 2)
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, table.schema), target / f"{name}.parquet"
        )


def _inject_edge_cases(record: dict, schema: pa.Schema, rng: random.Random) -> None:
    for field in schema:
        if field.name in NON_NULL_COLUMNS or rng.random() > 0.05:
            continue
        edge_cases = (
            ["a", "B ", "C"]
            if field.name == "campaign"
            else _EDGE_CASE_VALUES.get(field.type, [None])
        )
        record[field.name] = rng.choice(edge_cases)
