"""Remove boilerplate lines repeated across a site's pages, such as menus, footers and cookie notices.

Line frequencies are computed per site, so a small site's footer is removed while lines that are merely common
across the web are kept. Only built-in Spark functions are used, and counting shuffles line hashes instead of text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    lit,
    lower,
    size,
    sort_array,
    split,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from tidebook.llm.joins import lookup_join, temp_column_name
from tidebook.session import BROADCAST_ROW_LIMIT, materialize

_TRIM_CHARS = " \t\r\x0b\x0c"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def drop_boilerplate_lines(
    pages_df: DataFrame,
    host: Column | str,
    max_share: float = 0.01,
    min_pages: int = 5,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_share`` of the pages with the same ``host``.

    On a small site every line exceeds that share, so a line must also appear on at least ``min_pages`` pages. Text is
    split on line feeds, and lines are compared after trimming whitespace. A line counts once per page, and all
    occurrences of a boilerplate line are removed. Blank lines and line order are preserved.

    A page duplicated many times on a site would lose every line in every copy. With ``copies_count_once``, a site's
    pages with the same set of lines count as one page, leaving them for document-level deduplication.

    All input rows and columns are returned, plus ``n_lines`` and ``n_dropped``, which overwrite existing columns with
    those names. Each row is a page, including duplicate rows, and null hosts are grouped as one site. Null text stays
    null, has zero lines and still counts as a page. Empty input produces an empty result.
    """
    if not 0 < max_share <= 1:
        raise ValueError("The share must lie in (0, 1].")
    site_key, boilerplate_col, matches_col, lines_col, cleaned_col = xxhash64(host), *(
        temp_column_name() for _ in range(4)
    )
    page_hashes_df = pages_df.select(
        site_key.alias("site"), _distinct_line_hashes(col("text")).alias("lines")
    )
    if copies_count_once:
        page_hashes_df = materialize(
            page_hashes_df.withColumn("lines", sort_array("lines")).distinct()
        )
    boilerplate_df = _boilerplate_by_site(page_hashes_df, max_share, min_pages)
    line_hashes = transform(lines_col, _line_hash)
    filtered_lines = F.filter(
        lines_col, lambda line: ~array_contains(matches_col, _line_hash(line))
    )
    return (
        lookup_join(
            pages_df,
            site_key,
            boilerplate_df,
            boilerplate_col,
            size("value"),
            broadcast_limit,
        )
        .withColumn(lines_col, split("text", "\n"))
        .withColumn(matches_col, array_intersect(line_hashes, boilerplate_col))
        # The explode blocks predicate pushdown. A filter pushed below a projection would re-evaluate these expressions.
        .withColumn(
            cleaned_col,
            explode(
                array(
                    when(array_size(matches_col) > 0, filtered_lines).otherwise(
                        col(lines_col)
                    )
                )
            ),
        )
        .withColumns(
            {
                "text": array_join(cleaned_col, "\n"),
                "n_lines": coalesce(array_size(lines_col), lit(0)).cast("long"),
                "n_dropped": coalesce(
                    array_size(lines_col) - array_size(cleaned_col), lit(0)
                ).cast("long"),
            }
        )
        .drop(boilerplate_col, matches_col, lines_col, cleaned_col)
    )


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_TRIM_CHARS)))


def _distinct_line_hashes(text: Column) -> Column:
    """Return the distinct hashes of all non-blank lines."""
    return array_except(
        transform(split(text, "\n"), _line_hash), array(_line_hash(lit("")))
    )


def _boilerplate_by_site(
    pages_df: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    """Return the boilerplate line hashes for each site.

    The number of hashes per site is bounded by its mean lines per page divided by ``max_share``, regardless of size.
    """
    # With a plain explode, Spark would hash all lines two more times just to filter out empty pages.
    lines_df = pages_df.select("site", explode_outer("lines").alias("line"))
    line_counts_df = lines_df.groupBy("site", "line").agg(count("*").alias("pages"))
    site_totals_df = pages_df.groupBy("site").agg(count("*").alias("rows"))
    site_totals_df = site_totals_df.select(
        col("site").alias("key"), col("rows").alias("value"), "rows"
    )
    return (
        lookup_join(
            line_counts_df.filter(col("pages") >= min_pages),
            col("site"),
            site_totals_df,
            "rows",
        )
        .filter(col("pages") / col("rows") > max_share)
        .groupBy(col("site").alias("key"), "rows")
        .agg(collect_list("line").alias("value"))
    )
