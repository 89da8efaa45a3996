"""Build copies of the input tables with edge-case rows added. All edge-case values and lines are synthetic."""

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "\t\n",
        "NA",
        " NA ",
        "nan",
        "Unknown",
        "\u00a0se\u2003",
        "EN",
        "phd",
        "Ünïcode 職",
        "😀",
        "\uffff",
    ),
    *("1e3", " +12. ", "-.5", "1,000", "12d", "inf", "1e999", "٣"),
    *("2024-02-29", "2024-02-30", " 2024-05-01\n", "2024-5-1"),
    *(
        ", ,",
        "SQL,,SQL , Python\u00a0",
        'say "hi", then\nleave',
        "back\\slash\\",
        "line\r\nbreak\r",
        "#1",
    ),
]
EDGE_CASE_VALUES = {
    pa.string(): EDGE_CASE_STRINGS,
    pa.float64(): [None, math.nan, math.inf, -math.inf, 0.0, -7.25, 0.5],
    pa.int64(): [None, 0, -3, 41],
    pa.int32(): [None, 0, 1, 2, -1],
    pa.timestamp("us"): [
        None,
        datetime(2025, 4, 6, 2, 30),
        datetime(2031, 12, 31, 23, 59, 59, 999_999),
    ],
}

EDGE_CASE_FILES = {
    "no_ids.csv": [
        *("", "\ufeff salary_usd ,industry,industry,extra"),
        *("10,a,b", "10,a,c,d", ",", " 7 ", "1,2,3,4,5", "\u2003"),
    ],
    "quoted.csv": [
        '"job_id","job_title"',
        '"1","say ""hi"", then go"',
        '2,5" disk',
        '"3"x,y',
        '4,"open',
        '"NA",""',
    ],
    "broken_header.csv": ['"job_id,job_title', "1,Engineer"],
    "header_only.csv": ["job_id,,salary_local"],
    "blank.csv": [" ", ""],
}

# Maps each table to its key column, followed by its non-nullable columns.
TABLES = {
    "postings": ("row_ord", "source_file"),
    "raw_postings_a": ("row_ord",),
    "raw_postings_b": ("row_ord",),
    "posting_arrivals": ("arrival_id", "received_at", "source_file"),
    "salary_predictions": ("row_ord", "model"),
    "high_salary_scores": ("row_ord", "model"),
    "lineitem": ("l_orderkey",),
}
FIRST_ADDED_KEY = 10**12


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Write a shuffled copy of each table, adding rows with edge-case values and many duplicates of one row."""
    rng = random.Random(5)
    for name, (key, *required) in TABLES.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        nullable_fields = [
            field for field in table.schema if field.name not in (key, *required)
        ]
        extra_rows = [
            row
            | {
                field.name: rng.choice(EDGE_CASE_VALUES[field.type])
                for field in nullable_fields
                if rng.random() < 0.3
            }
            for row in rng.choices(rows, k=60)
        ]
        extra_rows += [
            rows[0] | {field.name: None for field in nullable_fields}
        ] * 2 + [rows[1]] * 25
        rows += [
            row | {key: FIRST_ADDED_KEY + 7 * i} for i, row in enumerate(extra_rows)
        ]
        write_shuffled(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )

    lines = pq.read_table(source_dir / "posting_file_lines.parquet")
    extra_rows = [
        {"file_name": name, "line": line}
        for name, content in EDGE_CASE_FILES.items()
        for line in content
    ]
    rows = lines.to_pylist() + [
        row | {"row_ord": FIRST_ADDED_KEY + i} for i, row in enumerate(extra_rows)
    ]
    write_shuffled(
        pa.Table.from_pylist(rows, lines.schema),
        target_dir / "posting_file_lines.parquet",
    )


def write_shuffled(table: pa.Table, output_dir: Path, num_files: int = 3) -> None:
    """Shuffle the table's rows and split them across `num_files` Parquet files."""
    indices = random.Random(1).sample(range(table.num_rows), table.num_rows)
    output_dir.mkdir(parents=True)
    for i in range(num_files):
        pq.write_table(
            table.take(pa.array(indices[i::num_files], pa.int64())),
            output_dir / f"part-{i}.parquet",
        )
