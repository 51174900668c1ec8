"""Parse uploaded CSV files of stock rows, matched to columns by header name.

Every upload is one row whose ``content`` holds the whole file, so parsing is a
per-row expression: split into lines, split each line into cells,
unquote, and pick the required columns by their position in the header.  It runs
in the JVM and distributes over uploads and lines alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns an upload must name in its header (exact, case-sensitive).
REQUIRED_COLUMNS = ["sku", "event_type", "quantity", "event_id"]

# A cell is quoted (and may then hold line breaks) or runs to the next comma or line end.
_CELL = r'(?:"(?:[^"]++|"")*+"[^,\n]*+|[^,\n]*+)'
_LINE = rf"({_CELL}(?:,{_CELL})*+)(?:\n|\z)"


def _fields(line) -> F.Column:
    """Split one CSV line into unquoted field values (``""`` inside quotes is one quote)."""
    raw = F.regexp_extract_all(line, F.lit(rf"({_CELL})(?:,|\z)"), F.lit(1))
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def _lines(content: F.Column) -> F.Column:
    """The file's lines without a leading byte-order mark; a quoted cell may span several.

    Lines end in LF or CRLF; any other carriage return belongs to its cell.
    """
    lines = F.regexp_extract_all(F.regexp_replace(content, "^\ufeff", ""), F.lit(_LINE), F.lit(1))
    return F.transform(lines, lambda line: F.regexp_replace(line, r"\r\z", ""))


def upload_headers(uploads: DataFrame) -> DataFrame:
    """Per upload: its header fields and the required columns it lacks (``missing``)."""
    header = uploads.select(
        "upload_id",
        "organization_id",
        _fields(F.element_at(_lines(F.col("content")), 1)).alias("header"),
    )
    missing = F.filter(
        F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]),
        lambda c: ~F.array_contains(F.col("header"), c),
    )
    return header.withColumn("missing", missing)


def rejected_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads whose header lacks a required column, with the missing names."""
    return upload_headers(uploads).where(F.size("missing") > 0).select(
        "upload_id",
        "organization_id",
        F.concat(F.lit("CSV missing required columns: "), F.array_join("missing", ", ")).alias(
            "error"
        ),
    )


def read_event_csv(uploads: DataFrame) -> DataFrame:
    """One row per data line of every accepted upload, the four columns as written.

    Blank lines are skipped and not counted; ``row_number`` counts data lines from
    1.  Cells are never trimmed; an empty cell is NULL.  Extra columns are dropped.
    Blank lines are filtered out of each file's line array before it is exploded, so
    the exploded position is the row number and no window (or shuffle) is needed.
    """
    lines = _lines(F.col("content"))
    files = uploads.select(
        "upload_id",
        "organization_id",
        _fields(F.element_at(lines, 1)).alias("header"),
        F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), lambda x: x != "").alias(
            "data"
        ),
    )
    accepted = files.where(
        F.forall(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]), lambda c: F.array_contains("header", c))
    ).select(
        "upload_id",
        "organization_id",
        *[F.array_position("header", c).alias(f"pos_{c}") for c in REQUIRED_COLUMNS],
        F.posexplode("data").alias("pos", "line"),
    )
    fields = accepted.select(
        "upload_id",
        "organization_id",
        (F.col("pos") + 1).cast("bigint").alias("row_number"),
        _fields(F.col("line")).alias("f"),
        *[f"pos_{c}" for c in REQUIRED_COLUMNS],
    )

    def cell(c):
        v = F.try_element_at("f", F.col(f"pos_{c}").cast("int"))
        return F.when(v != "", v).alias(c)

    return fields.select(
        "upload_id", "organization_id", "row_number", *[cell(c) for c in REQUIRED_COLUMNS]
    )
