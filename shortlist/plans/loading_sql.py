"""DuckDB SQL equivalents of the loading plans."""

from __future__ import annotations

from shortlist.plans.exploration_sql import build_profile_sql
from shortlist.plans.shared_sql import finite, union_all
from shortlist.schema import APPLICANT_FEATURES, TEST_OFFERS, TRAIN_OFFERS

_DATASETS = {
    "train": "train_offers",
    "test": "test_offers",
    "feat": "applicant_features",
}

LOAD_DATASETS = union_all(f"""
    SELECT '{dataset}' AS dataset, count(*) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
           (SELECT count(*) FROM (DESCRIBE {table}))::INT AS column_count,
           count(DISTINCT app_id) AS applications,
           min(date_part) AS first_date, max(date_part) AS last_date,
           (SELECT bool_or(column_name = 'is_deal') FROM (DESCRIBE {table})) AS has_label
    FROM {table}""" for dataset, table in _DATASETS.items())

VALIDATE_REQUESTS = """
SELECT request_id, count(*) AS row_count, count(DISTINCT variant_no) AS offers,
       count(DISTINCT variant_no) FILTER (is_deal = 1) AS deals,
       count(DISTINCT variant_no) FILTER (is_deal IS NULL OR is_deal NOT IN (0, 1)) AS bad_labels,
       CASE WHEN bad_labels > 0 THEN 'bad_label' WHEN offers > 50 THEN 'too_many_offers'
            WHEN deals = 0 THEN 'no_deal' WHEN deals > 1 THEN 'several_deals'
            ELSE 'ok' END AS status
FROM train_offers GROUP BY request_id
"""

DOCUMENT_COLUMNS = f"""
WITH known AS (
    SELECT 'train_offers' AS owner, name_cols, isna FROM {build_profile_sql(TRAIN_OFFERS)}
    UNION ALL
    SELECT 'applicant_features', name_cols, isna FROM {build_profile_sql(APPLICANT_FEATURES)}
),
described AS (
    SELECT lower(trim(feature_name, ' ')) AS name_cols, count(*) AS n,
           min(description) FILTER (description <> '') AS description
    FROM feature_descriptions WHERE trim(feature_name, ' ') <> '' GROUP BY name_cols
)
SELECT coalesce(owner, 'none') AS table_name, name_cols, coalesce(n, 0) AS entries,
       description, isna
FROM known FULL JOIN described USING (name_cols)
"""

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "BIGINT": "[+-]?[0-9]+",
    "INT": "[+-]?[0-9]+",
    "DOUBLE": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "DATE": _DATE_PATTERN,
    "TIMESTAMP": _DATE_PATTERN
    + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?",
}
_SQL_TYPES = {
    "long": "BIGINT",
    "integer": "INT",
    "double": "DOUBLE",
    "decimal": "DOUBLE",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}

_RECORDS_CTE = f"""
records AS (
    SELECT line_id, regexp_full_match(line_text || ',', '(({_CSV_FIELD_PATTERN}),){{21}}') AS well_formed,
           [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)] AS fields,
           [nullif(nullif(trim(f, ' '), ''), 'NaN') FOR f IN fields] AS stated
    FROM offer_csv_lines WHERE line_text <> '' AND NOT starts_with(line_text, 'app_id,')
)"""


def _build_parse_expression(text_expr: str, sql_type: str) -> str:
    cast_expr = f"try_cast({text_expr} AS {sql_type})"
    is_valid_format = f"regexp_full_match({text_expr}, '{_TYPE_PATTERNS[sql_type]}') AND {text_expr} NOT LIKE '0000-%'"
    return f"if({is_valid_format}, {finite(cast_expr) if sql_type == 'DOUBLE' else cast_expr}, NULL)"


_FIELDS = [
    (position, field.name, _SQL_TYPES.get(field.dataType.typeName()))
    for position, field in enumerate(TEST_OFFERS.schema, 1)
]
_PARSED_COLUMNS = ", ".join(
    (
        _build_parse_expression(f"stated[{n}]", sql_type)
        if sql_type
        else f"nullif(fields[{n}], '')"
    )
    + f" AS {name}"
    for n, name, sql_type in _FIELDS
)
_ANY_INVALID = " OR ".join(
    f"(stated[{n}] IS NOT NULL AND {name} IS NULL)"
    for n, name, sql_type in _FIELDS
    if sql_type
)

INGEST_OFFER_CSV = f"""
WITH {_RECORDS_CTE},
evaluated AS (
    SELECT *, CASE WHEN NOT well_formed THEN 'bad_shape' WHEN {_ANY_INVALID} THEN 'bad_value'
                   WHEN request_id IS NULL OR variant_no IS NULL THEN 'no_key'
                   ELSE 'ok' END AS status
    FROM (SELECT *, {_PARSED_COLUMNS} FROM records)
)
SELECT line_id, status,
       {", ".join(f"if(status = 'ok', {name}, NULL) AS {name}" for _, name, _ in _FIELDS)}
FROM evaluated
"""

INFER_OFFER_CSV_TYPES = f"""
WITH {_RECORDS_CTE},
cells AS (
    SELECT unnest(range(1, 22))::INT AS field_no, unnest({TEST_OFFERS.schema.names}) AS name_cols,
           unnest(stated) AS cell
    FROM records WHERE well_formed
)
SELECT field_no, name_cols, count(*) - count(cell) AS missing_values,
       count({_build_parse_expression("cell", "BIGINT")}) AS integer_values,
       count({_build_parse_expression("cell", "DOUBLE")}) - integer_values AS fraction_values,
       count(cell) - integer_values - fraction_values AS text_values,
       CASE WHEN text_values > 0 THEN 'string'
            WHEN integer_values > 0 AND fraction_values = 0 THEN 'bigint'
            ELSE 'double' END AS inferred_type
FROM cells GROUP BY field_no, name_cols
"""
