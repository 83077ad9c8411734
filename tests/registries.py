"""Builders for small test registries. All records are synthetic; invalid values are intentional."""

import datetime
import math
import random
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortsmith.config import DEFAULT_CONFIG

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
EDGE_CASE_DATES = [
    None,
    "",
    " ",
    "unknown",
    "2024-02-30",
    "2023-02-29",
    "2024-02-29",
    "2024-3-4",
    "20240314",
    "2024",
    "2024-03-14 ",
    "2024-03-14\n",
    "2024-03-14T08:00",
    "03/14/2024",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "２０２４-03-14",
    "+024-03-14",
    "1969-12-31",
]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    999.0,
    999.0,
    0.0,
    -0.0,
    -35.5,
    2.1,
    1561.0,
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " HOSP_01",
    "hosp_01",
    'a,"b"\\',
    "two\nlines",
    "cr\rlf\r\n",
    "\\",
    '"',
    '""',
    "#",
    "null",
    "Sjukhus Å",
    "\U0001f3e5",
    "\uffee",
    "x" * 5000,
]
EDGE_CASE_FIELDS = [
    "",
    " ",
    "120,5",
    "95 min",
    "n/a",
    "NaN",
    "Infinity",
    "1.25E+2",
    "1e999",
    ".5",
    "5.",
    "+10",
    "-0",
    "20.0",
    "10 ",
    "１０",
    "1d",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "0" * 30 + "7",
    '"10"',
    "2024-02-30",
    "0001-01-01",
]


def add_file(
    data_dir: Path,
    source: str,
    rows: list[tuple],
    file_stem: str = "",
    **column_renames: str,
) -> None:
    """Write rows to a new Parquet file in the source's directory, applying ``column_renames``."""
    source_config = DEFAULT_CONFIG.sources[source]
    schema = pa.schema(
        [
            (column.raw_name, ARROW_TYPES[column.type])
            for column in source_config.columns
        ]
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    table_dir = Path(data_dir) / f"{source_config.table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table.rename_columns(column_renames), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"{file_stem or uuid.uuid4().hex}.parquet"
    )


def procedure(number: int, **changes) -> tuple:
    """Build a valid hip procedure row for patient ``number``, with ``changes`` as overrides."""
    defaults = {
        "id": f"PRC_1{number:05d}",
        "patient": f"PAT_{number:04d}",
        "hospital": "HOSP_01",
        "day": "2025-01-01",
        "joint": 10,
        "minutes": 100.0,
    }
    return tuple((defaults | changes).values())


def baseline(
    number: int, bmi: float | None = 30.0, born: str | None = "1965-01-01"
) -> tuple:
    """Build a baseline row for patient ``number``, by default aged 60 on the procedure date."""
    return f"PAT_{number:04d}", born, 70.0, bmi and bmi * 70.0**2 / 703


def readmission(number: int, readmit_date: str | None = "2025-01-15") -> tuple:
    """Build a readmission row for procedure ``number``."""
    return procedure(number)[0], readmit_date, "T84.0"


def delivery(delivery_id: int, procedure_row: tuple) -> tuple:
    """Build a feed row from a procedure row. Higher delivery IDs are more recent."""
    return delivery_id, datetime.datetime(2026, 1, 1), *procedure_row


def write_registry(data_dir: Path, **rows: list[tuple]) -> str:
    """Write each source as two Parquet files. Omitted sources are written as empty tables."""
    for source in DEFAULT_CONFIG.sources:
        for file_index in (0, 1):
            add_file(data_dir, source, rows.get(source, [])[file_index::2])
    return str(data_dir)


def make_edge_case_tables(
    seed: int = 1, size: int = 600, fault_rate: float = 0.08
) -> dict[str, list]:
    """Generate rows per source with many nulls, duplicates, ties, hot keys and malformed values."""
    rng = random.Random(seed)

    def maybe_corrupt(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < fault_rate else value

    def maybe_corrupt_id(key):
        fullwidth = key.translate(
            {ord(digit): 0xFF10 + int(digit) for digit in "0123456789"}
        )
        malformed_ids = [
            None,
            "",
            key.lower(),
            f" {key}",
            f"{key}\n",
            key.replace("_", "-"),
            fullwidth,
        ]
        return maybe_corrupt(
            key, [*malformed_ids, key[:-1], f"{key}77", f"{key}\u00a0"]
        )

    def make_procedure_id():
        return maybe_corrupt_id(f"PRC_{rng.randrange(size):06d}")

    def make_patient_id(hot_key_rate=0.0):
        number = 0 if rng.random() < hot_key_rate else rng.randrange(size // 2 + 1)
        return maybe_corrupt_id(f"PAT_{number:04d}")

    def make_date(base_date, day_offsets):
        date = datetime.date.fromisoformat(base_date) + datetime.timedelta(
            rng.choice(day_offsets)
        )
        return maybe_corrupt(date.isoformat(), EDGE_CASE_DATES)

    def make_number(mean, stddev):
        return maybe_corrupt(round(rng.gauss(mean, stddev), 1), EDGE_CASE_NUMBERS)

    def make_timestamp():
        return datetime.datetime(
            2026, rng.randint(1, 3), rng.choice([1, 15, 28]), 23, 59, 59
        )

    def make_procedure():
        return (
            make_procedure_id(),
            make_patient_id(hot_key_rate=1 / 3),
            maybe_corrupt(f"HOSP_{rng.randint(1, 5):02d}", EDGE_CASE_TEXTS),
            make_date("2024-12-01", [-400, 0, 1, 30, 31, 32, 60]),
            maybe_corrupt(rng.choice([10, 20]), [None, 30, -1, 2**62]),
            make_number(120, 25),
        )

    def make_readmission():
        diagnosis = maybe_corrupt(f"T{rng.randrange(80, 95)}.0", EDGE_CASE_TEXTS)
        readmit_date = make_date(
            "2024-12-01", [-1, 0, 1, 45, 90, 91, 92, 121, 150, 151]
        )
        return make_procedure_id(), readmit_date, diagnosis

    def make_extract_line():
        fields = [
            "" if value is None else maybe_corrupt(str(value), EDGE_CASE_FIELDS)
            for value in make_procedure()
        ]
        header = DEFAULT_CONFIG.extracts.header
        edge_case_lines = [
            "",
            " ",
            header,
            f"{header} ",
            "|||||",
            ";".join(fields),
            "|".join(fields * 2),
        ]
        return maybe_corrupt(
            "|".join(fields),
            [*edge_case_lines, "|".join(fields[:5]), "|".join(fields) + "|"],
        )

    def make_override(override_id):
        column = rng.choice(["bmi", "age_at_procedure", "surgical_duration_min"])
        column = maybe_corrupt(column, [None, "BMI", "hospital_id"])
        return (
            override_id,
            make_procedure_id(),
            column,
            make_number(50, 25),
            make_timestamp(),
        )

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        return rows

    baselines = [
        (
            make_patient_id(),
            make_date("1935-01-01", range(20000)),
            make_number(67, 4),
            make_number(195, 35),
        )
        for _ in range(size)
    ]
    return {
        "procedures": add_duplicates([make_procedure() for _ in range(size)]),
        "patients": add_duplicates(baselines),
        "readmissions": add_duplicates([make_readmission() for _ in range(size)]),
        "feed": add_duplicates(
            [(n, make_timestamp(), *make_procedure()) for n in range(size // 2)]
        ),
        "extract_lines": [
            (n, f"file {n % 7}.txt", n // 7 + 1, make_extract_line())
            for n in range(size)
        ],
        "manual_overrides": [make_override(n) for n in range(size)],
        "value_maps": [
            ("joint_type_raw", "10", "HIP"),
            ("joint_type_raw", "20", "KNEE"),
            ("joint_type_raw", "HIP", "mapped twice"),
            ("hospital_id", "HOSP_01", "North"),
            ("hospital_id", "HOSP_02", "North"),
            ("hospital_id", "HOSP_03", "HOSP_01"),
            ("hospital_id", "30", "not a joint"),
            ("hospital_id", "", "UNMAPPED"),
            ("readmit_icd10", "T84.0", "DEVICE"),
            ("readmit_icd10", "T81.0", "WOUND"),
        ],
    }
