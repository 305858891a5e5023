"""Removing the lines that a site repeats on many of its pages, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    split,
    transform,
    xxhash64,
    zeroifnull,
)

from scoreyard.llm.frames import count_below, look_up, unpack_row, pack_row
from scoreyard.operators.joins import fits_broadcast
from scoreyard.storage.scratch import checkpoint_rows

# In a shuffle, the pages of this many of the largest sites are split into parts of this size.
_SITE_SALTING_THRESHOLD = 100_000
_PAGES_PER_SALT = 20_000


def remove_boilerplate_lines(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.01,
    min_pages: int = 5,
) -> DataFrame:
    """Drop each line that occurs on more than `max_ratio` of its host's pages.

    Replaces `text`, and adds `n_lines` and `n_removed_lines`. For crawled pages, pass
    `F.try_parse_url("url", F.lit("HOST"))` as the host.

    Lines end at line feeds, and are compared without the white space around them. A line counts
    once per page, and must be on `min_pages` pages as well, so small sites keep their content. A
    line at exactly the ratio stays, and so do blank lines. Every row is a page, repeated or not,
    and pages without a host form one site. A null text stays null and has no lines, an empty one
    stays empty, and no text is too long. Ids may be null, and no rows give no rows. Other columns
    pass through, but for any named like the results.
    """
    site = xxhash64(col(host) if isinstance(host, str) else host).alias("site")
    pages = docs.select(pack_row(), site)
    by_site = checkpoint_rows(_find_boilerplate_by_site(pages, max_ratio, min_pages))

    def is_content(line: Column) -> Column:
        # As a lambda's variable, the key is computed once and not in each step of the search.
        listed = col("boilerplate")
        own = array(_hash_line(line))
        return ~exists(
            own, lambda key: get(listed, count_below(listed, key)).eqNullSafe(key)
        )

    cleaned = _join_boilerplate(pages, by_site).select(
        "row",
        array_size(_split_lines()).alias("n_lines"),
        F.filter(_split_lines(), is_content).alias("kept"),
    )
    return unpack_row(
        cleaned,
        array_join("kept", "\n").alias("text"),
        zeroifnull("n_lines").cast("long").alias("n_lines"),
        zeroifnull(col("n_lines") - array_size("kept"))
        .cast("long")
        .alias("n_removed_lines"),
    )


def _find_boilerplate_by_site(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Per site that has any, the sorted keys of its boilerplate lines, and `n_pages`.

    The list doesn't grow with the site: it has fewer than its mean lines per page / `max_ratio`.
    """
    totals = checkpoint_rows(
        pages.groupBy("site")
        .agg(count("*").alias("n_pages"))
        .filter(col("n_pages") >= min_pages)
    )
    frequent = checkpoint_rows(
        pages.select(
            "site",
            explode(array_distinct(transform(_split_lines(), _hash_line))).alias(
                "line"
            ),
        )
        .filter(col("line") != _hash_line(lit("")))
        .groupBy("site", "line")
        .agg(count("*").alias("n_with_line"))
        .filter(col("n_with_line") >= min_pages)
    )
    return (
        look_up(frequent, totals, "site", uses="n_pages")
        .filter(col("n_with_line") / col("n_pages") > max_ratio)
        .groupBy("site", "n_pages")
        .agg(sort_array(collect_list("line")).alias("boilerplate"))
    )


def _join_boilerplate(pages: DataFrame, by_site: DataFrame) -> DataFrame:
    """Give each page its site's list: by broadcast, or by a shuffle that splits large sites."""
    if fits_broadcast(by_site, 8 * array_size("boilerplate") + 64):
        return pages.join(broadcast(by_site), "site", "left")
    n_salts = ceil(col("n_pages") / _PAGES_PER_SALT).alias("n_salts")
    largest = broadcast(
        by_site.orderBy(desc("n_pages"), "site")
        .limit(_SITE_SALTING_THRESHOLD)
        .select("site", n_salts)
    )
    salts = coalesce("n_salts", lit(1))
    salted = pages.join(largest, "site", "left").select(
        *pages.columns, pmod(xxhash64("row.doc_id", "row.text"), salts).alias("salt")
    )
    copies = by_site.join(largest, "site", "left").select(
        "site", "boilerplate", explode(sequence(lit(0), salts - 1)).alias("salt")
    )
    return salted.join(copies, ["site", "salt"], "left")


def _split_lines() -> Column:
    return split("row.text", "\n")


def _hash_line(line: Column) -> Column:
    return xxhash64(btrim(line, lit(" \t\v\f\r")))
