"""Removes the lines that a site repeats on many of its pages.

A line's frequency is relative to its site: pages of the site with the line,
divided by all pages of the site. Lines above ``ratio`` are boilerplate and go;
the same line stays where another site uses it rarely.

Everything is DataFrame expressions. Lines are compared by a 64-bit hash. A site
has at most ``average lines per page / ratio`` boilerplate lines whatever its
size, so its list of them is short and is joined to the pages as one array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import free_names
from tillroll.llm.stored import store

# Low enough for the footers of one language or section on a mixed site. Passages
# that only copies of the same page share are rarer than that on large sites, and
# on fewer than LEAST_PAGES pages of small ones.
RATIO, LEAST_PAGES = 0.0075, 5


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, site: str, text: str, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``(site, lines)``: per site, the hashes of its boilerplate lines, ascending."""
    own = F.array_distinct(F.transform(F.filter(_lines(F.col(text)), lambda x: F.trim(x) != ""), _key))
    seen = pages.select(F.col(site).alias("site"), F.explode(own).alias("line"))
    often = seen.groupBy("site", "line").agg(F.count("*").alias("with_line")).where(F.col("with_line") >= least_pages)
    sizes = pages.groupBy(F.col(site).alias("of")).agg(F.count("*").alias("pages"))
    repeated = often.join(sizes, F.col("site").eqNullSafe(F.col("of"))).where(F.col("with_line") > ratio * F.col("pages"))
    return repeated.groupBy("site").agg(F.array_sort(F.collect_set("line")).alias("lines"))


def drop_boilerplate(
    pages: DataFrame, site: str = "source", text: str = "text", ratio: float = RATIO, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """``pages`` without boilerplate lines, and ``n_dropped_lines`` for each.

    A line counts once per page, whatever blanks surround it; blank lines stay.
    A line must be on ``least_pages`` pages at least, so that small sites keep
    theirs. NULL texts stay NULL, pages without a site form one of their own,
    repeated rows count as pages, and an empty table stays empty. A page that
    consists of boilerplate keeps its row, with an empty text. Other columns
    pass through; one named ``n_dropped_lines`` is replaced.
    """
    rows = pages.drop("n_dropped_lines")
    listed = store(boilerplate_lines(rows, site, text, ratio, least_pages), "boilerplate")
    own_site, lines, left = free_names(rows, "_site", "_lines", "_kept")
    listed = listed.select(F.col("site").alias(own_site), F.col("lines").alias(lines))
    joined = rows.join(listed, F.col(site).eqNullSafe(F.col(own_site)), "left")
    kept = F.filter(_lines(F.col(text)), lambda x: (F.trim(x) == "") | ~F.array_contains(lines, _key(x)))
    joined = joined.withColumn(left, F.when(F.col(lines).isNotNull(), kept))
    dropped = F.when(F.col(left).isNotNull(), F.size(_lines(F.col(text))) - F.size(left)).otherwise(0)
    clean = F.when(dropped > 0, F.array_join(left, "\n")).otherwise(F.col(text))
    out = [clean.alias(c) if c.lower() == text.lower() else F.col(c) for c in rows.columns]
    return joined.select(*out, dropped.cast("long").alias("n_dropped_lines"))
