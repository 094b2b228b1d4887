"""Detect and remove benchmark contamination in training documents, entirely in the JVM.

A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
Benchmark items are matched by n-grams of ``window`` words; shorter items are matched in full.
The corpus is filtered against a broadcast set of n-gram hashes, so only candidate matches are
shuffled. Each candidate is then compared word for word to rule out hash collisions.

Null texts have no words and never match, and an empty benchmark matches nothing. All document
rows are processed the same way, whether their id is null, duplicated or unique.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
)

from shortlist.functions.numeric import column_named
from shortlist.llm.columns import document_identity, text_or_empty, unpacked, row_struct
from shortlist.llm.groups import materialize_lookup
from shortlist.llm.spans import total_span_length, merge_spans, spans_or_empty, outside
from shortlist.operators.skew import HotKeys
from shortlist.session import stored

WINDOW = 10

# About 150 MB as a hash table. Larger sets fall back to a shuffle join.
MAX_BROADCAST_HASHES = 4_000_000

# Texts are scanned in chunks of this many words to keep intermediate rows small.
_STRETCH = 512

# Java matches a class of single characters by table lookup, several times faster than ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"


@dataclass(frozen=True)
class BenchmarkIndex:
    """Index of a benchmark's distinct n-grams (``windows``), their source items and lengths."""

    windows: DataFrame
    sizes: list[int]
    count: int

    @classmethod
    def of(
        cls,
        items: DataFrame,
        window: int = WINDOW,
        *,
        key: str = "item_id",
        text: str = "text",
    ) -> BenchmarkIndex:
        """Index benchmark items. Items with a null key still match but are not listed."""
        if window < 1:
            raise ValueError(f"A window has at least one word, not {window}")
        tokenized = items.select(
            column_named(key).cast("string").alias("item"), _words(text)
        )
        with_size = tokenized.withColumn("size", least(F.size("words"), lit(window)))
        ngrams = stored(
            _windows(with_size.filter(col("size") > 0), "item")
            .groupBy("hash", "window", "size")
            .agg(collect_set("item").alias("items")),
            "benchmark",
        )
        sizes, count = ngrams.agg(collect_set("size"), F.count("*")).first()
        return cls(ngrams, sorted(sizes), count)

    def find(
        self, documents: DataFrame, *, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Add benchmark overlap columns, replacing existing columns with the same names.

        ``spans`` holds the merged ranges of matched words, ``n_hit`` the matched word count and
        ``n_words`` the total word count. ``items`` lists the matched item keys, sorted as strings.
        """
        hits = stored(self._hits(documents, key, text), "hits")
        matched_items = (
            hits.select("document", explode("items").alias("item"))
            .groupBy("document")
            .agg(sort_array(collect_set("item")).alias("items"))
        )
        n_words = regexp_count(text_or_empty(text), lit(_WORD)).cast("long")
        output_cols = {
            "n_hit": total_span_length(spans_or_empty("spans")),
            "spans": spans_or_empty("spans"),
            "items": coalesce("items", array().cast("array<string>")),
        }
        return (
            documents.withColumn("n_words", n_words)
            .select(row_struct(), document_identity(key, text))
            .join(
                merge_spans(hits).join(matched_items, "document", "left"),
                "document",
                "left",
            )
            .transform(unpacked, output_cols)
        )

    def drop_documents(
        self, documents: DataFrame, *, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return only the rows with no benchmark match."""
        hit_docs = materialize_lookup(
            self._hits(documents, key, text).select("document").distinct()
        )
        rows = documents.select(row_struct(), document_identity(key, text))
        return rows.join(hit_docs, "document", "left_anti").select("row.*")

    def remove_spans(
        self, documents: DataFrame, *, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Remove matched words and their trailing separators from the text, keeping all rows."""
        spans = materialize_lookup(merge_spans(self._hits(documents, key, text)))
        original_text = col("row")[text]
        tokens = regexp_extract_all(original_text, lit(f"{_WORD}[{_SEPARATORS}]*"), 0)
        remaining_text = concat(
            regexp_extract(original_text, f"^[{_SEPARATORS}]*", 0),
            array_join(outside(tokens, col("spans")), ""),
        )
        cleaned_text = when(isnull("spans"), original_text).otherwise(remaining_text)
        return (
            documents.select(row_struct(), document_identity(key, text))
            .join(spans, "document", "left")
            .transform(unpacked, {text: cleaned_text})
        )

    def _hits(self, documents: DataFrame, key: str, text: str) -> DataFrame:
        """Return ``document``, ``start``, ``end`` and ``items`` for each verified n-gram match."""
        hashes = self.windows.select("hash")
        if self.count <= MAX_BROADCAST_HASHES:
            hashes = broadcast(hashes)
        with_size = documents.select(
            document_identity(key, text), _words(text)
        ).withColumn("size", explode(lit(self.sizes).cast("array<int>")))
        ngrams = _windows(with_size, "document")
        candidates = stored(ngrams.join(hashes, "hash", "left_semi"), "suspects")
        lookup = self.windows.select("hash", col("window").alias("wanted"), "items")
        matched = HotKeys.find(candidates, "hash").join(
            candidates, lookup, spread_by=["document"]
        )
        verified = matched.filter(col("window") == col("wanted"))
        end = col("start") + col("size")
        return verified.select("document", "start", end.alias("end"), "items")


def _words(name: str) -> Column:
    """Tokenize a text column into words, lowercasing only ASCII letters.

    ``lower`` is much faster than ``translate`` but also changes non-ASCII letters, so it is
    applied only to pure ASCII text.
    """
    text = text_or_empty(name)
    lowercased = when(length(text) == octet_length(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return regexp_extract_all(lowercased, lit(_WORD), 0).alias("words")


def _windows(rows: DataFrame, id_col: str) -> DataFrame:
    """Explode ``words`` into n-grams (``window``) of length ``size``, with hash and start offset.

    N-grams are built one per row to use codegen; higher-order array functions are interpreted.
    """
    size, n_words = col("size"), F.size("words")
    starts = sequence(lit(0), n_words, lit(_STRETCH))
    chunks = transform(
        starts, lambda start: F.slice("words", start + 1, _STRETCH + size - 1)
    )
    offsets = when(n_words >= size, sequence(lit(0), n_words - size))
    return (
        rows.select(id_col, "size", posexplode(chunks).alias("stretch", "words"))
        .withColumn("offset", explode(offsets))
        .select(
            id_col,
            "size",
            (_STRETCH * col("stretch") + col("offset")).alias("start"),
            F.slice("words", col("offset") + 1, size).alias("window"),
        )
        .withColumn("hash", xxhash64("window"))
    )
