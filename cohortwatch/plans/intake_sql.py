"""DuckDB reference queries for the intake jobs."""

from cohortwatch.plans.shared_sql import CURRENT_RECORDS
from cohortwatch.schema import STUDENTS

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_NUMBER_TYPES = {
    f.name: f.dataType.simpleString() for f in STUDENTS if f.name != "major"
}
_TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": "-?[0-9]+([.][0-9]+)?",
}

_VALID_HEADER_CONDITION = " AND ".join(
    f"len([f FOR f IN header.fields IF f = '{name}']) = 1" for name in STUDENTS.names
)
_TEXT_COLUMNS = ", ".join(
    f"nullif(line.fields[list_position(header.fields, '{name}')], '') AS {name}"
    for name in STUDENTS.names
)
_WELL_FORMED_CONDITION = " AND ".join(
    f"({name} IS NULL OR regexp_full_match({name}, '{_TYPE_PATTERNS[dtype]}')"
    f" AND isfinite(try_cast({name} AS {dtype})))"
    for name, dtype in _NUMBER_TYPES.items()
)
_TYPED_COLUMNS = ", ".join(
    f"try_cast({name} AS {dtype}) AS {name}" for name, dtype in _NUMBER_TYPES.items()
)

ACCEPTED_ROSTER_STUDENTS = rf"""
    WITH lines AS (
        SELECT file_id, line_no,
               regexp_replace(regexp_replace(line_text, '^\x{{FEFF}}', ''), '\r$', '') AS body
        FROM roster_lines
    ),
    records AS (
        SELECT file_id, line_no,
               [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(body || ',', '({_FIELD_PATTERN}),', 1)] AS fields
        FROM lines
        WHERE body <> '' AND regexp_full_match(body, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*')
    ),
    texts AS (
        SELECT {_TEXT_COLUMNS}, file_id, line.line_no
        FROM records line JOIN records header USING (file_id)
        WHERE header.line_no = 1 AND line.line_no > 1
          AND len(line.fields) = len(header.fields) AND {_VALID_HEADER_CONDITION}
    ),
    typed AS (SELECT * REPLACE ({_TYPED_COLUMNS}) FROM texts WHERE {_WELL_FORMED_CONDITION})
    SELECT * FROM typed
    WHERE student_id IS NOT NULL AND coalesce(retained_to_year2, 0) IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY file_id DESC, line_no DESC) = 1
"""

STUDENTS_AFTER_CSV = "SELECT * REPLACE (nullif(major, '') AS major) FROM students"

_DOMAINS = {
    "age": "BETWEEN 17 AND 45",
    "first_gen": "IN (0, 1)",
    "hs_gpa": "BETWEEN 1.8 AND 4",
    "credits_attempted": "IN (12, 13, 15, 16, 18)",
    "weekly_lms_logins": ">= 0",
    "unmet_need_usd": "BETWEEN 0 AND 20000",
    "distance_from_home_mi": ">= 0",
    "first_term_gpa": "BETWEEN 0 AND 4",
    "retained_to_year2": "IN (0, 1)",
}

VIOLATIONS_PER_COLUMN = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
           count({name}) FILTER (NOT {name} {_DOMAINS.get(name, "IS NOT NULL")}) AS n_invalid,
           n_null + n_invalid = 0 AS passed
    FROM students
    """ for name in STUDENTS.names)

CLIPPED_VALUES = """
    SELECT student_id,
           CASE WHEN s.age < 17 THEN 17 WHEN s.age > 45 THEN 45 ELSE s.age END AS age,
           CASE WHEN s.hs_gpa < 1.8 THEN 1.8 WHEN s.hs_gpa > 4 THEN 4 ELSE s.hs_gpa END AS hs_gpa,
           CASE WHEN s.first_term_gpa < 0 THEN 0 WHEN s.first_term_gpa > 4 THEN 4
                ELSE s.first_term_gpa END AS first_term_gpa,
           CASE WHEN s.unmet_need_usd < 0 THEN 0 WHEN s.unmet_need_usd > 20000 THEN 20000
                ELSE s.unmet_need_usd END AS unmet_need_usd,
           if(s.weekly_lms_logins < 0, 0, s.weekly_lms_logins) AS weekly_lms_logins,
           abs(s.distance_from_home_mi::BIGINT) AS distance_from_home_mi,
           len([1 FOR outside IN [
               s.age NOT BETWEEN 17 AND 45, s.hs_gpa NOT BETWEEN 1.8 AND 4,
               s.first_term_gpa NOT BETWEEN 0 AND 4, s.unmet_need_usd NOT BETWEEN 0 AND 20000,
               s.weekly_lms_logins < 0, s.distance_from_home_mi < 0] IF outside])::INT AS n_changed
    FROM students s
"""

COHORT_AFTER_UPDATES = CURRENT_RECORDS

_RECORD_COLUMNS = ", ".join(STUDENTS.names[1:])

RECORD_VERSIONS = f"""
    WITH records AS (
        SELECT *, [struct_pack({_RECORD_COLUMNS})] AS record
        FROM (SELECT * FROM students UNION ALL BY NAME SELECT * FROM student_updates)
        QUALIFY row_number() OVER (PARTITION BY student_id, updated_at ORDER BY update_id DESC) = 1
    ),
    changes AS (
        SELECT * FROM records QUALIFY record IS DISTINCT FROM
            lag(record) OVER (PARTITION BY student_id ORDER BY updated_at NULLS FIRST)
    )
    SELECT student_id, (row_number() OVER own)::INT AS version_no, {_RECORD_COLUMNS},
           update_id, updated_at AS valid_from, lead(updated_at) OVER own AS valid_to
    FROM changes WINDOW own AS (PARTITION BY student_id ORDER BY updated_at NULLS FIRST)
"""
