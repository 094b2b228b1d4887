"""Test data builders. All offers, applicants and scores are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shortlist import schema
from shortlist.ranker.scoring import Node
from shortlist.schema import TableSpec

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

VALID_CSV_LINE = "1,2,3,4,2025-05-01,2025-05-01 03:28:03.459,450000,490000,48,60,21.90,-10.5,2.32,0.05,0"
VALID_CSV_LINE += ",web,cash,low,light,Y,N"


def offer(request_id: int, variant_no: int, **overrides) -> dict:
    """Build an offer row with default values. Decimal columns accept plain numbers."""
    row = {
        "app_id": 1,
        "request_id": request_id,
        "offer_id": 1000 * request_id + variant_no,
        "variant_no": variant_no,
        "date_part": date(2024, 6, 3),
        "request_received": datetime(2024, 6, 3, 12),
        "offer_limit": 500_000.0,
        "req_loan_amount": 500_000.0,
        "term": 36,
        "req_term": 36,
        "rate": 15,
        "eva": 1000,
        "eva_perc": 2,
        "ncl": 0.01,
        "pil1mtrx_offer": 0,
        "channel": "web",
        "offer_type": "cash",
        "risk_level_map": "low",
        "verif_compl": "light",
        "verif_need": "N",
        "need_2ndfl": "N",
        "is_deal": 0,
    } | overrides
    for name in ("rate", "eva", "eva_perc", "ncl"):
        row[name] = None if row[name] is None else Decimal(str(row[name]))
    return row


def score(
    model: str, request_id: int, variant_no: int, value: float | None, day: int = 1
) -> dict:
    """Build a score row exported on the given day of March 2025."""
    return {
        "model_name": model,
        "request_id": request_id,
        "variant_no": variant_no,
        "score": value,
        "exported_at": datetime(2025, 3, day),
    }


def make_csv_line(**overrides: str) -> str:
    """Build a CSV record from valid defaults and the given field overrides."""
    defaults = dict(zip(schema.TEST_OFFERS.schema.names, VALID_CSV_LINE.split(",")))
    return ",".join((defaults | overrides).values())


def make_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema))


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def make_offers_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, schema.TRAIN_OFFERS, rows)


def write_rows(data_dir: Path, spec: TableSpec, rows: Iterable[dict]) -> str:
    """Write one Parquet file, named after the table, and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(spec, rows), data_dir / f"{spec.name}.parquet")
    return str(data_dir)


def make_edge_case_offers(
    seed: int, first_request: int = 1, requests: int = 60
) -> list[dict]:
    """Generate skewed offers with edge-case values.

    A third of the requests share one application, one request has many offers, and one offer is
    heavily duplicated.
    """
    rng = random.Random(seed)

    def sample_value(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else default

    rows = []
    for request_index in range(requests):
        day = date(2024, 12, 20) + timedelta(rng.randrange(20))
        app_id = sample_value(
            7 if request_index % 3 == 0 else rng.randrange(10, 40), None
        )
        num_offers = 130 if request_index == 4 else rng.choice([1, 2, 3, 5, 6, 9, 22])
        for variant_no in sorted(rng.sample(range(1, 200), num_offers)):
            row = offer(
                first_request + request_index,
                variant_no,
                app_id=app_id if rng.random() < 0.97 else rng.choice([None, 8]),
                offer_id=sample_value(len(rows), None),
                date_part=(
                    sample_value(day, None, day + timedelta(2))
                    if request_index != 5
                    else None
                ),
                request_received=sample_value(
                    datetime(*day.timetuple()[:3], 23, 59), None
                ),
                offer_limit=sample_value(
                    rng.randrange(1, 60) * 1e4, *NON_FINITE_VALUES, 0.0, -1e6, -9e6, 3e8
                ),
                req_loan_amount=sample_value(
                    rng.randrange(1, 9) * 1e5, *NON_FINITE_VALUES, -1.0, 2e8, 4e8
                ),
                term=sample_value(rng.choice([12, 24, 36]), None, 2**31 - 1),
                req_term=sample_value(24, None, 0, -1, -(2**31)),
                rate=sample_value(rng.choice([9.9, 12.5, 12.9, 19.9]), None, 0),
                eva=sample_value(rng.randrange(-(10**6), 10**7) / 100, None, 0),
                eva_perc=sample_value(rng.randrange(-300, 900) / 100, None),
                ncl=sample_value(rng.randrange(900) / 10_000, None, 0, -0.0001),
                pil1mtrx_offer=sample_value(rng.randrange(2), None),
                channel=sample_value(
                    rng.choice(["web", "branch"]),
                    *[None, "", " web", "Web", "café", "café", "～", "\U0001f3e6"],
                    f'new, "{seed}"',
                ),
                offer_type=sample_value(
                    rng.choice(["cash", "top_up"]), None, f"kind {seed}"
                ),
                risk_level_map=sample_value(
                    rng.choice(["low", "high"]), None, "unrated", "HIGH"
                ),
                verif_compl=sample_value(rng.choice(["none", "full"]), None, "Full"),
                verif_need=sample_value(rng.choice("NY"), None, "y"),
                need_2ndfl=None,
                is_deal=(
                    int(rng.random() < 0.2)
                    if rng.random() < 0.98
                    else rng.choice([None, -1, 2])
                ),
            )
            rows += [row] * (2 if rng.random() < 0.05 else 1)
    rows += [rows[0]] * 40
    rng.shuffle(rows)
    return rows


def make_edge_case_scores(
    seed: int, offers: list[dict], export_days: list[int]
) -> list[dict]:
    """Generate tied, missing, duplicate and orphaned scores across the given export days."""
    rng = random.Random(seed)
    keys = sorted({(row["request_id"], row["variant_no"]) for row in offers})
    keys += [(keys[0][0], 999), (10**9, 1)]
    rows = []
    for model_index, model in enumerate(
        ["prior_a", "prior_b", "prior_c", "_Prior/../a b"]
    ):
        for request_id, variant_no in keys:
            if request_id % 7 == model_index or rng.random() < 0.1:
                continue
            for day in rng.sample(
                export_days, 2 if len(export_days) > 1 and rng.random() < 0.2 else 1
            ):
                finite_value = rng.choice(
                    [0.0, -0.0, 0.1, 0.2, 0.3, -800.0, round(rng.gauss(), 4)]
                )
                value = (
                    finite_value
                    if rng.random() < 0.9
                    else rng.choice(NON_FINITE_VALUES)
                )
                num_copies = rng.choice([1, 1, 1, 2])
                rows += [score(model, request_id, variant_no, value, day)] * num_copies
    rng.shuffle(rows)
    return rows


def make_edge_case_applicants(seed: int, offers: list[dict]) -> list[dict]:
    """Generate snapshots for most (application, date) keys, some reloaded with different values."""
    rng = random.Random(seed)
    keys = sorted(
        {
            (o["app_id"], o["date_part"])
            for o in offers
            if o["app_id"] and o["date_part"]
        }
    )
    rows = []
    for app_id, day in [*rng.sample(keys, len(keys) * 4 // 5), (99, date(2020, 1, 1))]:
        for hour in rng.sample(range(24), rng.choice([1, 1, 2, 3])):
            snapshot = {
                "app_id": app_id,
                "date_part": day,
                "loaded_at": datetime(2025, 2, 1, hour),
                "profuct_upsell_flag": rng.choice([None, None, 0, 1]),
                "monthly_income_amt": rng.choice(
                    [*NON_FINITE_VALUES, 0.0, -0.0, rng.random()]
                ),
                "overdue_amt": rng.choice([None, math.nan]),
                "employer_name": rng.choice(
                    [None, "", 'A, "B"\nC ' * 300, f"firm {hour}"]
                ),
                "country": "RU",
                "gp_date": day,
            }
            rows += [snapshot] * rng.choice([1, 1, 2])
    return rows


def make_edge_case_csv_lines() -> list[dict]:
    """Build CSV lines covering every kind of malformed record the parser must distinguish."""
    lines = [
        *[
            ",".join(schema.TEST_OFFERS.schema.names),
            None,
            "",
            " ",
            VALID_CSV_LINE,
            VALID_CSV_LINE,
        ],
        *[VALID_CSV_LINE + ",", VALID_CSV_LINE[:40], "," * 20],
        *[
            make_csv_line(channel=text)
            for text in ('"a, ""b"""', 'a"b', '"a"b', '"a', '""', " NaN ")
        ],
        *[
            make_csv_line(rate=text)
            for text in (" 1.5 ", "1e3", ".5", "NaN", '"1,5"', "5%", "1e999")
        ],
        *[
            make_csv_line(term=text)
            for text in ("+7", "7.0", "2147483648", "9223372036854775808")
        ],
        *[make_csv_line(date_part=text) for text in ("2025-02-30", "2025-5-1", " ")],
        *[make_csv_line(request_id=""), make_csv_line(variant_no="NaN", rate="x")],
    ]
    return [
        {"line_id": i, "file_name": "a.csv", "line_text": line}
        for i, line in enumerate(lines)
    ]


def make_edge_case_trees(seed: int) -> list[dict]:
    """Generate two small tree ensembles covering every feature type.

    Includes single-leaf trees and a gap in the tree numbers.
    """
    rng = random.Random(seed)
    thresholds = {
        "rate": 12.5,
        "offer_limit": 0.25,
        "variant_no": 90.0,
        "term_to_req": 0.7,
        "eva_rank_in_app": 4.0,
        "rate_pct_in_app": 0.51,
        "limit_zscore_in_app": 0.1,
        "ncl_diff_from_best": 0.03333,
        "week": 1.0,
    }
    categories = {"channel": ["", "web", "café"], "offer_type": [], "need_2ndfl": ["Y"]}

    def build_subtree(node_id: int, depth: int) -> list[Node]:
        if depth == 0 or rng.random() < 0.15:
            return [Node(node_id, leaf_value=rng.randrange(-64, 64) / 64)]
        feature = rng.choice([*thresholds, *categories])
        split = Node(
            node_id,
            feature,
            thresholds.get(feature),
            categories.get(feature),
            rng.random() < 0.5,
        )
        return [
            *build_subtree(2 * node_id + 1, depth - 1),
            split,
            *build_subtree(2 * node_id, depth - 1),
        ]

    return [
        {
            "model_name": model,
            "tree_no": tree_no,
            "nodes": build_subtree(1, 0 if tree_no == 2 else 3),
        }
        for model, tree_numbers in [
            ("leafwise", [*range(75, 10, -1), 2, 1]),
            ("depthwise", [1, 2, 3]),
        ]
        for tree_no in tree_numbers
    ]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write a small edge-case dataset for every input table and return the directory path."""
    train = make_edge_case_offers(1)
    test = make_edge_case_offers(2, first_request=1000, requests=30)
    descriptions = [
        ("rate", "b"),
        (" RATE ", 'a, "quoted"\nline'),
        ("rate", ""),
        ("app_id", None),
        ("gone", "Stale"),
        (None, "No name"),
        ("  ", "Blank name"),
    ]
    description_rows = [
        {"feature_name": name, "description": text} for name, text in descriptions
    ]
    tables = [
        (schema.TRAIN_OFFERS, train),
        (schema.TEST_OFFERS, test),
        (schema.HOLDOUT_SCORES, make_edge_case_scores(3, train, [1])),
        (schema.SUBMISSION_SCORES, make_edge_case_scores(4, test, [1, 8, 15])),
        (schema.APPLICANT_FEATURES, make_edge_case_applicants(5, train)),
        (schema.OFFER_CSV_LINES, make_edge_case_csv_lines()),
        (schema.RANKER_TREES, make_edge_case_trees(6)),
        (schema.FEATURE_DESCRIPTIONS, description_rows),
    ]
    for spec, rows in tables:
        write_rows(data_dir, spec, rows)
    return str(data_dir)
