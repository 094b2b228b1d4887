"""Schemas and key columns of the input tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

OFFER_KEY = ["request_id", "variant_no"]
SCORE_KEY = ["model_name", *OFFER_KEY]
SNAPSHOT_KEY = ["app_id", "date_part"]
LABEL = "is_deal"

IDENTIFIERS = ["app_id", "request_id", "offer_id"]
AMOUNTS = ["offer_limit", "req_loan_amount"]
NUMERIC_MEASURES = [*AMOUNTS, "term", "req_term", "rate", "eva", "eva_perc", "ncl"]
CATEGORIES = [
    "channel",
    "offer_type",
    "risk_level_map",
    "verif_compl",
    "verif_need",
    "need_2ndfl",
]


@dataclass(frozen=True)
class TableSpec:
    """A table's file name and declared schema.

    ``required`` lists the columns that must be present (all declared columns by default).
    ``free_text`` indicates that values may be multiline, which matters when reading CSV.
    """

    name: str
    schema: StructType
    required: tuple[str, ...] | None = None
    free_text: bool = False

    def renamed(self, column: str, name: str) -> TableSpec:
        """Return a copy of the spec with ``column`` renamed to ``name``."""
        fields = [
            StructField(name, f.dataType) if f.name == column else f
            for f in self.schema
        ]
        required = self.required and tuple(
            name if n == column else n for n in self.required
        )
        return replace(self, schema=StructType(fields), required=required)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_OFFER_COLUMNS = dict(
    app_id=LongType(),
    request_id=LongType(),
    offer_id=LongType(),
    variant_no=IntegerType(),
    date_part=DateType(),
    request_received=TimestampNTZType(),
    offer_limit=DoubleType(),
    req_loan_amount=DoubleType(),
    term=IntegerType(),
    req_term=IntegerType(),
    rate=DecimalType(6, 2),
    eva=DecimalType(16, 2),
    eva_perc=DecimalType(8, 2),
    ncl=DecimalType(8, 4),
    pil1mtrx_offer=IntegerType(),
    **dict.fromkeys(CATEGORIES, StringType()),
)

_SCORE_COLUMNS = dict(
    request_id=LongType(),
    variant_no=IntegerType(),
    model_name=StringType(),
    score=DoubleType(),
)

TRAIN_OFFERS = TableSpec(
    "train_offers", build_schema(**_OFFER_COLUMNS, is_deal=IntegerType())
)
TEST_OFFERS = TableSpec("test_offers", build_schema(**_OFFER_COLUMNS))
HOLDOUT_SCORES = TableSpec("holdout_scores", build_schema(**_SCORE_COLUMNS))
SUBMISSION_SCORES = TableSpec(
    "submission_scores", build_schema(**_SCORE_COLUMNS, exported_at=TimestampNTZType())
)

APPLICANT_FEATURES = TableSpec(
    "applicant_features",
    build_schema(
        app_id=LongType(),
        date_part=DateType(),
        loaded_at=TimestampNTZType(),
        profuct_upsell_flag=IntegerType(),
        monthly_income_amt=DoubleType(),
        account_balance_amt=DoubleType(),
        card_spend_amt=DoubleType(),
        deposit_amt=DoubleType(),
        overdue_amt=DoubleType(),
        debt_to_income=DoubleType(),
        bureau_score=DoubleType(),
        rate_page_views=DoubleType(),
        age_years=IntegerType(),
        tenure_months=IntegerType(),
        open_loans_cnt=IntegerType(),
        layout_version=IntegerType(),
        client_segment=StringType(),
        region_code=StringType(),
        employer_name=StringType(),
        country=StringType(),
        per_capita_income_rur_amt=DoubleType(),
        lanumberofchildren=IntegerType(),
        laorganizationtype=StringType(),
        loanapplrealtytype=StringType(),
        loanapplworktype=StringType(),
        lalifeinsurance=StringType(),
        loanapplsocialstatus=StringType(),
        anotherincome_rur_amt=DoubleType(),
        loanapplpositiontype=StringType(),
        gp_date=DateType(),
        ei_date=DateType(),
        nb_date=DateType(),
    ),
    required=tuple(SNAPSHOT_KEY),
    free_text=True,
)

OFFER_CSV_LINES = TableSpec(
    "offer_csv_lines",
    build_schema(line_id=LongType(), file_name=StringType(), line_text=StringType()),
)

FEATURE_DESCRIPTIONS = TableSpec(
    "feature_descriptions",
    build_schema(feature_name=StringType(), description=StringType()),
    free_text=True,
)

TREE_NODE_SCHEMA = build_schema(
    node_no=IntegerType(),
    feature=StringType(),
    threshold=DoubleType(),
    categories=ArrayType(StringType()),
    missing_left=BooleanType(),
    leaf_value=DoubleType(),
)

RANKER_TREES = TableSpec(
    "ranker_trees",
    build_schema(
        model_name=StringType(),
        tree_no=IntegerType(),
        nodes=ArrayType(TREE_NODE_SCHEMA),
    ),
)
