"""Builders for small test tables. All students, scores and roster lines are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwatch.defaults import FEATURE_DEFAULTS
from cohortwatch.runtime import create_small_df
from cohortwatch.schema import FEATURES, STUDENTS
from cohortwatch.sources.tables import SCHEMAS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=timezone.utc)
BOM = "\N{BYTE ORDER MARK}"
HEADER = ",".join(STUDENTS.names)

MODEL_TERMS = [
    dict(
        zip(
            ("term", "feature", "category", "center", "spread", "weight"),
            term,
            strict=True,
        )
    )
    for term in (
        ("intercept", "intercept", "", 0.0, 1.0, 0.3),
        ("age", "age", "", 20.0, 3.0, 0.0),
        ("hs_gpa", "hs_gpa", "", 3.2, 0.45, 0.47),
        ("first_term_gpa", "first_term_gpa", "", 2.7, 0.57, 0.83),
        ("weekly_lms_logins", "weekly_lms_logins", "", 5.5, 3.1, 0.39),
        ("unmet_need_usd", "unmet_need_usd", "", 5300.0, 3700.0, -0.17),
        ("major=Business", "major", "Business", 0.0, 1.0, -0.25),
        ("major=", "major", "", 0.0, 1.0, 0.4),
        ("first_gen=1", "first_gen", "1", 0.0, 1.0, -0.25),
    )
]

# These two letters sort in opposite orders by code point and by UTF-16 code unit.
_UNICODE_LETTERS = (
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{MATHEMATICAL BOLD CAPITAL A}",
)
EDGE_CASE_MAJORS = (
    "",
    " ",
    "business",
    "Business ",
    'a,"b"',
    "x\ny",
    "c\\d",
    *_UNICODE_LETTERS,
)


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    names = StructType.fromDDL(schema).names
    return create_small_df(
        spark, (dict(zip(names, row, strict=True)) for row in rows), schema
    )


def collect_tuples(df: DataFrame, *sort_cols: str) -> list[tuple]:
    """Collect rows as tuples, sorted by ``sort_cols`` if given."""
    return [
        tuple(row) for row in (df.orderBy(*sort_cols) if sort_cols else df).collect()
    ]


def student(student_id: int, **changes: object) -> dict:
    """Build a default retained student in the holdout cohort, with ``changes`` as overrides."""
    defaults = {"entry_cohort": 2023, **FEATURE_DEFAULTS, "retained_to_year2": 1}
    return {"student_id": student_id, **defaults, **changes}


def create_students_df(spark: SparkSession, students: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from records built by :func:`student`."""
    return create_small_df(spark, students, STUDENTS.toDDL())


def append_rows(warehouse: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Append ``rows`` to a warehouse table as a single Parquet file."""
    table_dir = warehouse / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(SCHEMAS[table]) if table in SCHEMAS else None
    part_id = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_dir / f"part-{part_id}.parquet"
    )


def build_warehouse(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Build a warehouse with a small saved model. Unspecified tables are empty."""
    for table, rows in {
        **dict.fromkeys(SCHEMAS, ()),
        "model_terms": MODEL_TERMS,
        **tables,
    }.items():
        append_rows(folder, table, rows)
    return str(folder)


def build_edge_case_warehouse(folder: Path, seed: int = 5) -> str:
    """Build tables with nulls, ties, extreme values, unusual strings, hot keys and duplicates."""
    rng = random.Random(seed)
    ids = [-(2**63), -7, 0, 2**63 - 1, *rng.sample(range(10, 5_000_000), 900)]

    def random_timestamp() -> datetime:
        return BASE_TIMESTAMP + timedelta(hours=rng.randrange(-30, 30, 3))

    def random_id() -> int:
        return rng.choice([ids[4], rng.choice(ids), rng.randrange(1, 9)])

    updates = [
        _make_edge_case_student(rng, random_id())
        | {"update_id": i, "updated_at": random_timestamp()}
        for i in range(200)
    ]
    requests = [
        _make_edge_case_student(rng, rng.choice([None, random_id(), random_id()]))
        | dict.fromkeys(rng.sample(FEATURES, rng.choice([0, 0, 2, 9])))
        | {"request_id": i, "requested_at": random_timestamp() if i % 9 else None}
        for i in range(200)
    ]
    students = [_make_edge_case_student(rng, student_id) for student_id in ids]
    scores = _make_edge_case_scores(rng, students)
    return build_warehouse(
        folder,
        students=students,
        student_updates=updates + updates[:1] * 100,
        scoring_requests=requests + requests[1:2] * 100,
        model_scores=scores + scores[::7] + scores[-1:] * 1000,
        roster_lines=_make_corrupted_lines(rng),
    )


def _make_edge_case_student(rng: random.Random, student_id: int | None) -> dict:
    def maybe_replace(value: object, *edge_cases: object) -> object:
        return value if rng.random() < 0.9 else rng.choice([None, *edge_cases])

    edge_major = rng.choice(EDGE_CASE_MAJORS)
    gpa = rng.randrange(0, 401, 25) / 100
    return {
        "student_id": student_id,
        "entry_cohort": maybe_replace(rng.choice([2021, 2022, 2023, 2023]), 2024, 0),
        "major": maybe_replace(
            rng.choice(["Business", "Nursing", edge_major]), f"own {student_id}"
        ),
        "age": maybe_replace(rng.randrange(17, 24), 0, 124),
        "first_gen": maybe_replace(rng.randrange(2), 9, 10, -1),
        "hs_gpa": maybe_replace(rng.randrange(180, 401) / 100, 88.5, 3.0625),
        "credits_attempted": 15 if rng.random() < 0.95 else None,
        "weekly_lms_logins": maybe_replace(rng.randrange(12), INT_MIN, INT_MAX),
        "unmet_need_usd": maybe_replace(
            rng.randrange(0, 20001, 500), -3900, 2_000_000_000
        ),
        "distance_from_home_mi": maybe_replace(rng.randrange(300), INT_MIN, -5),
        "first_term_gpa": maybe_replace(gpa, -1.0, 4.33, 2.0005),
        "retained_to_year2": maybe_replace(int(rng.random() < 0.3 + gpa / 6), 2),
    }


def _make_edge_case_scores(
    rng: random.Random, students: Sequence[Mapping]
) -> list[dict]:
    holdout = [row for row in students if row["entry_cohort"] == 2023]
    retained = [row for row in holdout if row["retained_to_year2"] == 1]
    dropouts = [row for row in holdout if row["retained_to_year2"] == 0]
    models = {
        "smooth": ([*students, student(3)], rng.random),
        "steps": (students, lambda: rng.choice([None, -0.0, 0.0, 0.5, 0.5, 0.9, 7.0])),
        "flat": (holdout, lambda: 0.25),
        "stayers only": (retained[:7], rng.random),
        "": (dropouts[:1], rng.random),
    }
    return [
        {
            "student_id": row["student_id"],
            "model_name": name,
            "risk": risk_fn(),
            "scored_at": BASE_TIMESTAMP,
        }
        for name, (scored_students, risk_fn) in models.items()
        for row in scored_students
    ]


def _make_corrupted_lines(rng: random.Random) -> list[dict]:
    """Generate valid roster lines and corrupt each at one random position."""
    noise = [
        "",
        "",
        '"',
        '""',
        ",",
        " ",
        "-",
        ".",
        "0",
        "9" * 12,
        "\r",
        "\n",
        BOM,
        "e3",
    ]
    headers = [HEADER, f"{BOM}{HEADER}\r", f"{HEADER},age", f'"{HEADER}', "", None]
    lines = []
    for file_id, header in enumerate(headers):
        texts = [header]
        for _ in range(300 if file_id < 2 else 5):
            line = (
                f'{rng.randrange(150)},2023,"Art, ""new""",19,0,3.2,15,,5000,100,2.8,1'
            )
            offset = rng.randrange(len(line) + 1)
            texts.append(
                line[:offset] + rng.choice(noise) + line[offset + rng.randrange(2) :]
            )
        lines += make_roster_lines(file_id, *texts)
    return lines


def make_roster_lines(file_id: int, *texts: str | None) -> list[dict]:
    """Build the ``roster_lines`` records for one uploaded file."""
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, start=1)
    ]
