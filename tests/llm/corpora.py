"""Builders for small test corpora. All texts and pages are synthetic."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shortlist.sources.literals import create_local_dataframe

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """row document key count group cell bytes rows spans start end items size words window
hash fingerprint root first leader content page payload ids id origin _salt _pieces a.b""".split()

EDGE_CASE_TEXTS = [
    "",
    " ",
    "\n\n \t",
    "x",
    "Two words",
    "  Mixed CASE,  two spaces\tand a tab \r\n then ÀÉß ΣΑΣ İ ﬁ é ",
    "it's 3.14 <|endoftext|> a b   c 　 d \x00 \x1f e",
    "日本語のテキスト 한국어 단어 😀 \U0010ffff",
]


def generate_text(seed: int, num_words: int, per_line: int = 8) -> str:
    """Generate lines of random synthetic words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("ka lo mi ré tu Sa ne vo".split(), k=3))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[n : n + per_line]) for n in range(0, num_words, per_line)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build edge-case ``(doc_id, text)`` rows.

    Covers null and duplicate IDs, duplicate rows and texts, shared passages, and empty and long
    texts.
    """
    shared_passage = generate_text(100, 40)
    rows = [(n, generate_text(n, 5 + 17 * n)) for n in range(20)]
    rows += [(20 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (
            40 + n,
            f"{generate_text(40 + n, 24)}\n{shared_passage}\n{generate_text(50 + n, 9)}",
        )
        for n in range(4)
    ]
    rows += [(60 + n, rows[7][1]) for n in range(15)]
    rows += [
        (80, rows[19][1] + " more"),
        (81, generate_text(81, 30_000)),
        (82, "ab" * 3000),
        (83, None),
    ]
    rows += [
        rows[3],
        rows[3],
        (5, generate_text(90, 30)),
        (-(2**62), shared_passage),
        (2**62 + 1, "last"),
    ]
    return [*rows, (None, generate_text(91, 30)), (None, rows[4][1]), (None, None)]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame, with each extra column set to its own name."""
    df = create_local_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES])


def assert_extra_columns_preserved(
    result: DataFrame, replaced: tuple[str, ...] = ()
) -> None:
    """Assert that the extra columns from :func:`documents` are unchanged, except ``replaced``."""
    row = result.first().asDict()
    assert all(
        row[name] == name for name in CONFLICTING_COLUMN_NAMES if name not in replaced
    )


def write_corpus(
    data_dir: Path, rows: list[tuple], benchmark_items: list[tuple] = ()
) -> str:
    """Write the documents, pages, labels and benchmark tables and return the directory path."""
    ids = pa.array([r[0] for r in rows], "int64")
    texts = pa.array([r[1] for r in rows], "string")
    html = [
        text and f"<nav><a>Home</a></nav><article><p>{text}</article>"
        for _, text in rows
    ]
    urls = [
        None if n % 7 == 0 else f"http://example.org/a b\r\n/{n}"
        for n in range(len(rows))
    ]
    extra_columns = {
        name: pa.array([name] * len(rows), "string")
        for name in CONFLICTING_COLUMN_NAMES
    }
    lengths = pa.array([text and len(text) or 0 for _, text in rows], "int64")
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "n_chars": lengths,
            **extra_columns,
        },
        "pages": {
            "page_id": ids,
            "url": pa.array(urls, "string"),
            "html": pa.array(html, "string"),
            **extra_columns,
        },
        "labels": {
            "doc_id": ids,
            "toxic": pa.array([n % 9 and None for n in range(len(rows))], "int32"),
        },
        "benchmark": {
            "item_id": pa.array([item[0] for item in benchmark_items], "int64"),
            "text": pa.array([item[1] for item in benchmark_items], "string"),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def get_tokenizer_path(name: str) -> Path:
    """Return the path of a public vocabulary file in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], name)
