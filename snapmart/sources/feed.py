"""Landed feed files: current copies, path routing, JSON validation and the documents every job reads.

A landed file is a row ``(path, landed_at, content)``. The same path can land several times; the
copy with the greatest ``landed_at`` is current, and only the current copy decides whether the path
is a document. A document is a current copy of one of the five staged endpoints whose whole content
is one valid JSON value.

Scale: ``content`` is the only wide column. Jobs that need only names or times never read it
(Parquet column pruning), and jobs that need a few endpoints filter on the path before the one
shuffle that picks current copies. That pick is a path-keyed aggregate that Spark combines
map-side, so repeated uploads of one path never pile up in one task.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.expressions import STAGED_ENDPOINTS

FEED_FILES = "feed_files"
STAGED_KEYS = "staged_keys"
COMPETITION_PINS = "competition_pins"

DOCUMENT_COLUMNS = ["path", "competition_code", "snap_shot_date", "endpoint", "raw"]

# Follows each text while it is validated. Made anew per process, so that no file can hold it.
END_MARKER = uuid.uuid4().hex


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the given Parquet tables in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_FILES)


def read_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COMPETITION_PINS)


def read_staged_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STAGED_KEYS)


# ---------------------------------------------------------------- path routing


def path_segments(path: Column) -> Column:
    return F.split(path, "/", -1)


def endpoint_of(file_name: Column) -> Column:
    """The file name's first '_' token, or its second when the first is exactly 'wc'."""
    tokens = F.split(file_name, "_", -1)
    first = F.get(tokens, 0)
    return F.when(first == "wc", F.get(tokens, 1)).otherwise(first)


def with_route(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Add ``n_segments``, ``competition_code``, ``snap_shot_date``, ``file_name`` and ``endpoint``.

    The codes are null for a path with fewer than three '/'-separated segments.
    """
    segs = path_segments(F.col(path_col))
    n = F.size(segs)
    ok = n >= 3
    file_name = F.when(ok, F.get(segs, 2))
    return (
        df.withColumn("n_segments", n)
        .withColumn("competition_code", F.when(ok, F.get(segs, 0)))
        .withColumn("snap_shot_date", F.when(ok, F.get(segs, 1)))
        .withColumn("file_name", file_name)
        .withColumn("endpoint", F.when(ok, endpoint_of(file_name)))
    )


def table_name_of(endpoint: Column) -> Column:
    """Staging table of an endpoint: 'stg_' plus its routing name."""
    return F.concat(F.lit("stg_"), endpoint)


# ---------------------------------------------------------------- current copies


def endpoint_path_pattern(endpoints: Iterable[str]) -> str:
    """A regular expression true exactly for paths of three or more segments routed to ``endpoints``.

    The file name is the third segment; its first '_' token, or its second after a leading 'wc',
    must be one of the endpoints. One compact predicate keeps the scan filter small.
    """
    names = "|".join(re.escape(e) for e in endpoints)
    return rf"^[^/]*/[^/]*/(?:wc_)?(?:{names})(?:[_/]|$)"


def current_copies(feed: DataFrame, endpoints: Iterable[str] | None = None, folders: DataFrame | None = None) -> DataFrame:
    """One row per path: the copy with the greatest ``landed_at``, with its route.

    ``endpoints`` keeps only paths routed to those endpoints, and ``folders``, a table of
    ``(competition_code, snap_shot_date)``, only paths in those snapshot folders; both are decided
    from the path alone, before the shuffle and before any parsing. The pick is an aggregate keyed
    by path, so Spark combines copies map-side before shuffling: a path re-uploaded many times
    ships at most one copy per task, however hot it is.
    """
    rows = feed.select("path", "landed_at", "content")
    if endpoints is not None:
        rows = rows.where(F.col("path").rlike(endpoint_path_pattern(list(endpoints))))
    head = F.split(F.col("path"), "/", 3)
    has_folder = F.size(head) == 3
    keyed = rows.select(
        "path",
        "landed_at",
        "content",
        F.when(has_folder, F.get(head, 0)).alias("competition_code"),
        F.when(has_folder, F.get(head, 1)).alias("snap_shot_date"),
    )
    if folders is not None:
        keyed = keyed.join(folders.select("competition_code", "snap_shot_date"), ["competition_code", "snap_shot_date"], "left_semi")
    # The folder columns are functions of the path and ride along as keys. Copies of one path that
    # landed at the same time are identical, so the greatest (landed_at, content) pair is the
    # current copy without ambiguity.
    current = keyed.groupBy("competition_code", "snap_shot_date", "path").agg(
        F.max(F.struct("landed_at", "content")).alias("copy")
    )
    segs = path_segments(F.col("path"))
    n = F.size(segs)
    file_name = F.when(n >= 3, F.get(segs, 2))
    return current.select(
        "path",
        "competition_code",
        "snap_shot_date",
        file_name.alias("file_name"),
        F.when(n >= 3, endpoint_of(file_name)).alias("endpoint"),
        n.alias("n_segments"),
        F.col("copy.landed_at").alias("landed_at"),
        F.col("copy.content").alias("content"),
    )


def wrapped_json(content: Column) -> Column:
    """The text parsed as the first element of a JSON array that ends in a marker; null if not valid JSON.

    The parser stops at the end of the first value. A text that closes the array itself, whatever
    follows it, thus loses the marker, and two values in a row or an empty text fail or displace it.
    """
    return F.try_parse_json(F.concat(F.lit("["), content, F.lit(f',"{END_MARKER}"]')))


def is_one_value(wrapped: Column) -> Column:
    """True when a wrapped text holds exactly one JSON value, never null.

    ``wrapped`` is referenced once, so a filter on this parses each text once.
    """
    return F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == END_MARKER, F.lit(False))


def validated(copies: DataFrame) -> DataFrame:
    """Keep the copies whose content is one valid JSON value, with ``doc``, that parsed value.

    A filter does not share work with the projection after it, so the check and the value each
    reference the parse once: every text is parsed twice, not once per reference.
    """
    content = F.col("content")
    return copies.where(is_one_value(wrapped_json(content))).withColumn(
        "doc", F.try_variant_get(wrapped_json(content), "$[0]", "variant")
    )


def parsed(docs: DataFrame) -> DataFrame:
    """Add ``doc`` to documents whose ``raw`` text is known to be valid."""
    return docs.withColumn("doc", F.parse_json("raw"))


def documents(
    spark: SparkSession,
    feed: DataFrame,
    endpoints: Iterable[str] = STAGED_ENDPOINTS,
    with_doc: bool = True,
    folders: DataFrame | None = None,
) -> DataFrame:
    """The documents: current, valid copies of the staged endpoints.

    Columns: path, competition_code, snap_shot_date, endpoint, raw, landed_at and, with
    ``with_doc``, ``doc``, the parsed variant each model reads from. Parsed once, here.
    ``folders`` optionally restricts them to some snapshot folders (see ``current_copies``).
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wanted = [e for e in endpoints if e in STAGED_ENDPOINTS]
    docs = validated(current_copies(feed, wanted, folders))
    cols = [*DOCUMENT_COLUMNS[:-1], F.col("content").alias("raw"), "landed_at"]
    if with_doc:
        cols.append("doc")
    return docs.select(*cols)


def scan_raw_json(spark: SparkSession, feed: DataFrame) -> DataFrame:
    """Every document: path, competition_code, snap_shot_date, endpoint, raw (content unchanged)."""
    return documents(spark, feed, with_doc=False).select(*DOCUMENT_COLUMNS)


def invalid_reason() -> Column:
    """Why a routed copy with its ``content`` is no document; null if it is one."""
    known = F.col("endpoint").isin(list(STAGED_ENDPOINTS))
    return (
        F.when(F.col("n_segments") < 3, F.lit("bad_path"))
        .when(~known | F.col("endpoint").isNull(), F.lit("unknown_endpoint"))
        .when(F.col("content").rlike(r"^[ \t\r\n]*$"), F.lit("empty"))
        .when(~is_one_value(wrapped_json(F.col("content"))), F.lit("invalid_json"))
    )


def quarantine_invalid_files(spark: SparkSession, feed: DataFrame) -> DataFrame:
    """Every path whose current copy is not a document, with the first reason that applies.

    Reasons, in order: bad_path (fewer than three segments), unknown_endpoint, empty (only white
    space), invalid_json. An earlier valid copy does not rescue a path.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    copies = current_copies(feed, endpoints=None)
    return copies.select("path", "landed_at", invalid_reason().alias("reason")).where(F.col("reason").isNotNull())


def route_endpoint(feed: DataFrame) -> DataFrame:
    """Staging table name of every distinct path with at least three segments; content is not read."""
    paths = with_route(feed.select("path").distinct()).where(F.col("n_segments") >= 3)
    table = table_name_of(F.col("endpoint"))
    return paths.select(
        "path",
        table.alias("table_name"),
        F.coalesce(F.col("endpoint").isin(list(STAGED_ENDPOINTS)), F.lit(False)).alias("staged"),
    )


# The same routing stated in SQL over the landed-files table, as a check of route_endpoint.
ROUTE_ENDPOINT_SQL = """
WITH files AS (
    SELECT DISTINCT path, string_split(string_split(path, '/')[3], '_') AS toks
    FROM feed_files
    WHERE len(string_split(path, '/')) >= 3
), routed AS (
    SELECT path, CASE WHEN toks[1] = 'wc' THEN toks[2] ELSE toks[1] END AS endpoint FROM files
)
SELECT path,
       'stg_' || endpoint AS table_name,
       coalesce(endpoint IN ('matches', 'standings', 'teams', 'scorers', 'metadata'), false) AS staged
FROM routed
"""

# Snapshot folders stated in SQL, as a check of list_snapshots.
LIST_SNAPSHOTS_SQL = """
SELECT DISTINCT split_part(path, '/', 1) AS competition_code, split_part(path, '/', 2) AS snap_shot_date
FROM feed_files
WHERE len(string_split(path, '/')) >= 3
"""


def list_snapshots(feed: DataFrame) -> DataFrame:
    """Every snapshot folder in the lake, per competition, whatever its files hold."""
    return (
        with_route(feed.select("path"))
        .where(F.col("n_segments") >= 3)
        .select("competition_code", "snap_shot_date")
        .distinct()
    )
