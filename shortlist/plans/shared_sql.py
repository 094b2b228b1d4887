"""DuckDB SQL fragments shared across plans."""

from __future__ import annotations

from collections.abc import Iterable


def finite(value: str) -> str:
    """Return SQL that casts the value to a double, or null if it is not finite."""
    return f"(CASE WHEN isfinite(({value})::DOUBLE) THEN ({value})::DOUBLE END)"


def logged(amount: str) -> str:
    """Return SQL for ``ln(1 + amount / 1e6)``, or null where it is undefined."""
    return f"(CASE WHEN isfinite({amount}) AND {amount} > -1e6 THEN ln(1 + {amount} / 1e6) END)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields null if the result is not finite."""
    return finite(f"({numerator})::DOUBLE / nullif({denominator}, 0)")


def union_all(queries: Iterable[str]) -> str:
    """Combine the queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(queries)


def ndcg(k: int | str = 5) -> str:
    """Return a SQL aggregate for one request's NDCG@k from ``place`` and the binary ``deal``."""
    ideal_ranks = f"range(1, least(sum(deal), {k})::BIGINT + 1)"
    ideal_dcg = f"list_sum(list_transform({ideal_ranks}, lambda p: 1 / log2(p + 1)))"
    return f"(sum(CASE WHEN place <= {k} THEN deal / log2(place + 1) ELSE 0 END) / {ideal_dcg})"


def place(partition_by: str, score: str = "score") -> str:
    """Return SQL that ranks offers within each partition by descending score."""
    order_by = f"{score} DESC NULLS LAST, variant_no"
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"


LABELLED_OFFERS = (
    "(SELECT DISTINCT *, coalesce(is_deal = 1, false)::INT AS deal FROM train_offers)"
)

CURRENT_SCORES = f"""(
SELECT model_name, request_id, variant_no, {finite("score")} AS score, exported_at
FROM submission_scores
QUALIFY row_number() OVER (
    PARTITION BY model_name, request_id, variant_no ORDER BY exported_at DESC) = 1
)"""

CURRENT_SNAPSHOTS = """(
SELECT * FROM applicant_features
QUALIFY row_number() OVER (PARTITION BY app_id, date_part ORDER BY loaded_at DESC) = 1
)"""
