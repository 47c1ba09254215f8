"""Remove lines repeated across many pages of a site, using only built-in Spark functions.

The first pass counts pages per site and line hash; partial aggregation handles skew from very large
sites and very common lines. Each boilerplate line appears on more than ``max_ratio`` of the pages,
so the number of such lines per site is below its mean lines per page divided by ``max_ratio``,
regardless of page count. This small lookup is joined to the pages, which are filtered without
being exploded.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.columns import ColumnOrName, as_column, quoted
from metricloom.llm.frames import unique_column_name
from metricloom.operators.pinned import BROADCAST_BYTES, Pinned
from metricloom.sources.scratch import materialize

_PADDING = " \t\r"
# Number of hash buckets per site. A lookup only has to scan one bucket.
_LISTS = 64
_OVERHEAD_BYTES = 48


def host_of(url: ColumnOrName) -> Column:
    """Extract the lowercase host from a URL, without user info or port; null if there is none."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?(\[[^]]*]|[^/?#:]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def find_boilerplate_lines(
    pages: DataFrame,
    site: ColumnOrName,
    max_ratio: float = 0.02,
    min_pages: int = 3,
    text: str = "text",
) -> DataFrame:
    """Find lines on more than ``max_ratio`` of a site's pages and on at least ``min_pages`` pages.

    Returns ``site``, ``line_hash``, ``n_pages`` and ``ratio``. Every row counts as a page,
    including duplicates and rows without text. A line counts once per page, and texts are never
    truncated. A line exactly at ``max_ratio`` is not boilerplate.
    """
    hashes = F.array_distinct(
        F.transform(_split_lines(F.coalesce(text, F.lit(""))), _line_hash)
    )
    # Blank lines hash to null. With one null sentinel per page, its count is the site's page total.
    with_sentinel = F.array_union(hashes, F.array(F.lit(None).cast("long")))
    page_lines = pages.select(
        as_column(site).alias("site"), F.explode(with_sentinel).alias("line_hash")
    )
    page_counts = page_lines.groupBy("site", "line_hash").agg(
        F.count("*").alias("n_pages")
    )
    frequent_lines = materialize(
        page_counts.filter(F.col("site").isNotNull() & (F.col("n_pages") >= min_pages))
    )
    site_totals = frequent_lines.filter(F.col("line_hash").isNull()).select(
        "site", F.col("n_pages").alias("site_pages")
    )
    lines = frequent_lines.filter(F.col("line_hash").isNotNull()).join(
        site_totals, "site"
    )
    ratios = lines.select(
        "site",
        "line_hash",
        "n_pages",
        (F.col("n_pages") / F.col("site_pages")).alias("ratio"),
    )
    return ratios.filter(F.col("ratio") > max_ratio)


def drop_boilerplate(
    pages: DataFrame,
    site: ColumnOrName,
    max_ratio: float = 0.02,
    min_pages: int = 3,
    text: str = "text",
    with_counts: bool = True,
) -> DataFrame:
    """Remove the lines identified by :func:`find_boilerplate_lines` from ``text``.

    Adds ``n_lines`` and ``n_lines_dropped`` if ``with_counts`` is set. Lines are split on line
    feeds and compared by 64-bit hash after trimming spaces, tabs and carriage returns. Blank and
    non-boilerplate lines are preserved, in order and unchanged. No rows are dropped: null text
    stays null, a page containing only boilerplate becomes empty, and a page with a null site is
    left unchanged.
    """
    site_lookup = _group_lines_by_site(
        find_boilerplate_lines(pages, site, max_ratio, min_pages, text)
    )
    page = F.struct(*map(quoted, pages.columns)).alias("page")
    split_pages = pages.select(
        as_column(site).alias("site"), page, _split_lines(F.col(text)).alias("lines")
    )

    def is_content(line: Column) -> Column:
        bucket = F.try_element_at("lists", F.pmod(_line_hash(line), _LISTS))
        return ~F.coalesce(F.array_contains(bucket, _line_hash(line)), F.lit(False))

    content_col = unique_column_name(pages, "kept_lines")
    total_col = unique_column_name(pages, "all_lines")
    line_exprs = [
        F.filter("lines", is_content).alias(content_col),
        F.array_size("lines").alias(total_col),
    ]
    filtered = site_lookup.join_to(split_pages, ["site"], "left").select(
        "page", *line_exprs
    )
    counts = {
        "n_lines": F.coalesce(total_col, F.lit(0)),
        "n_lines_dropped": F.coalesce(
            F.col(total_col) - F.array_size(content_col), F.lit(0)
        ),
    }
    output_cols = {text: F.array_join(content_col, "\n")} | (
        counts if with_counts else {}
    )
    return (
        filtered.select("page.*", content_col, total_col)
        .withColumns(output_cols)
        .drop(content_col, total_col)
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(_PADDING))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _group_lines_by_site(lines: DataFrame) -> Pinned:
    """Bucket line hashes into one row per site, to be broadcast only if the table is small."""
    bucket_id = F.pmod("line_hash", _LISTS).alias("number")
    buckets = lines.groupBy("site", bucket_id).agg(
        F.collect_list("line_hash").alias("hashes")
    )
    sites = buckets.groupBy("site").agg(
        F.map_from_entries(F.collect_list(F.struct("number", "hashes"))).alias("lists"),
        F.sum(8 * F.size("hashes") + _OVERHEAD_BYTES).alias("n_bytes"),
    )
    materialized = materialize(sites)
    row_bytes = (
        F.col("n_bytes")
        + F.octet_length(F.col("site").cast("string"))
        + _OVERHEAD_BYTES
    )
    (n_bytes,) = materialized.agg(F.sum(row_bytes)).first()
    return Pinned(
        materialized.drop("n_bytes"), is_small=(n_bytes or 0) <= BROADCAST_BYTES
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with boilerplate lines removed, using ``source`` as the site."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_boilerplate(docs.select("doc_id", "source", "text"), site="source")
