"""Summaries, ordering and messages built from a change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch import profiles
from shelfwatch.functions import text
from shelfwatch.session import work_dir


def _own() -> F.Column:
    return F.col("brand").isNotNull()


def keyword_summary(changes: DataFrame) -> DataFrame:
    """Changes per retailer, keyword and change type, own brands and the rest."""
    return changes.groupBy("retailer", "keyword", "attr_changed").agg(
        F.count_if(_own()).alias("changes_own"), F.count_if(~_own()).alias("changes_other"))


def keyword_pivot(summary: DataFrame) -> DataFrame:
    """One row per retailer and keyword, one column per brand split and change type.

    The pivot values are fixed, so Spark plans it as one aggregation without a
    pass to find them; a missing keyword and type pair is null, not 0.
    """
    labels = list(profiles.CHANGE_TYPES)
    wide = summary.groupBy("retailer", "keyword").pivot("attr_changed", labels).agg(
        F.first("changes_own").alias("own"), F.first("changes_other").alias("other"))
    cols = ["retailer", "keyword"]
    for label, short in profiles.CHANGE_TYPES.items():
        cols.append(F.col(f"`{label}_own`").cast("bigint").alias(f"own_{short}"))
        cols.append(F.col(f"`{label}_other`").cast("bigint").alias(f"other_{short}"))
    ordered = ["retailer", "keyword"] + [f"{side}_{short}" for short in profiles.CHANGE_TYPES.values()
                                         for side in ("own", "other")]
    return wide.select(*cols).select(*ordered)


def change_summary(changes: DataFrame) -> DataFrame:
    """Per retailer and change type: own and other counts and the reporting window."""
    return changes.groupBy("retailer", "attr_changed").agg(
        F.count_if(_own()).alias("changes_own"), F.count_if(~_own()).alias("changes_other"),
        F.max("report_time_from").alias("reporting_from"), F.max("report_time_to").alias("reporting_till"))


SORT_TIES = ["basepack", "grammage", "attr_prev", "attr_now", "brand", "report_time_from", "report_time_to"]
LOG_COLUMNS = ["keyword", "basepack", "grammage", "attr_changed", "attr_prev", "attr_now", "brand",
               "report_time_from", "report_time_to"]


def number_rows(df: DataFrame, group: str, order: list, name: str = "row_no") -> DataFrame:
    """Number each group's rows from 1 in ``order`` without putting a group in one task.

    The rows are range-partitioned and sorted on (group, order), so a group may
    span several partitions and each partition holds a contiguous run of it.
    Within a partition a row's place follows from its monotonically increasing
    id, which is written out with the row so that both uses below read the same
    one; a group's offset in a partition is the count of its rows in earlier
    partitions, taken from a table of one row per (partition, group).
    """
    keys = [F.col(group).asc_nulls_first()] + order
    parts = df.sparkSession.sparkContext.defaultParallelism
    ordered = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys) \
        .withColumn("_id", F.monotonically_increasing_id())
    work_dir(df.sparkSession)  # makes sure that there is a checkpoint folder
    ordered = ordered.checkpoint()
    ordered = ordered.withColumn("_part", F.shiftright(F.col("_id"), 33))
    runs = ordered.groupBy("_part", group).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return ordered.join(offsets.select("_part", group, "_first", "_offset"), ["_part", group]) \
        .withColumn(name, (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("bigint")) \
        .drop("_part", "_id", "_first", "_offset")


def _sort_order() -> list:
    return [F.col(c).asc_nulls_first() for c in ["keyword", "attr_changed", *SORT_TIES]]


def sort_changes(changes: DataFrame) -> DataFrame:
    """Number each retailer's change rows by keyword, then change type, then the other
    columns (nulls first), so only identical rows can swap places."""
    return number_rows(changes, "retailer", _sort_order()).select("retailer", "row_no", *LOG_COLUMNS)


def preview_changes(changes: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each retailer's sorted change log.

    A ``row_number() <= n`` filter lets Spark keep only the top rows of each
    retailer in every task before the shuffle (window group limit), so no task
    holds more than ``n`` rows of a retailer.
    """
    w = Window.partitionBy("retailer").orderBy(*_sort_order())
    ranked = changes.withColumn("row_no", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("row_no") <= n).select("retailer", "row_no", *LOG_COLUMNS)


def summary_table_html(summary: DataFrame) -> DataFrame:
    """Per retailer, its change summary as an HTML table (text escaped).

    A retailer has at most one row per change type, so the collected group is
    bounded by the five change types.
    """
    cell = lambda c: F.concat(F.lit("<td>"), text.html_escape(F.coalesce(c.cast("string"), F.lit(""))),
                              F.lit("</td>"))
    order = F.coalesce(*[F.when(F.col("attr_changed") == label, F.lit(i))
                         for i, label in enumerate(profiles.CHANGE_TYPES)], F.lit(99))
    rows = summary.select(
        "retailer",
        F.struct(order.alias("o"), F.col("attr_changed").alias("a"),
                 F.concat(F.lit("<tr>"), cell(F.col("attr_changed")), cell(F.col("changes_own")),
                          cell(F.col("changes_other")), cell(F.col("reporting_from")),
                          cell(F.col("reporting_till")), F.lit("</tr>")).alias("html")).alias("r"))
    header = ("<table><thead><tr><th>Change type</th><th>Own brands</th><th>Other brands</th>"
              "<th>Reporting from</th><th>Reporting till</th></tr></thead><tbody>")
    return rows.groupBy("retailer").agg(
        F.concat(F.lit(header), F.array_join(F.transform(F.array_sort(F.collect_list("r")), lambda r: r["html"]),
                                              ""), F.lit("</tbody></table>")).alias("body_html"))


def change_digest(storefronts: DataFrame, as_of: DataFrame, changes: DataFrame, summary: DataFrame) -> DataFrame:
    """One mail message per storefront retailer, even when nothing changed.

    ``as_of`` holds each retailer's run date; the subject reads
    'CI <retailer>: dd-Mon-yy'.
    """
    counts = changes.groupBy("retailer").agg(F.count(F.lit(1)).alias("item_count"))
    empty = ("<table><thead><tr><th>Change type</th><th>Own brands</th><th>Other brands</th>"
             "<th>Reporting from</th><th>Reporting till</th></tr></thead><tbody></tbody></table>")
    out = (storefronts.select("retailer")
           .join(as_of, "retailer", "left")
           .join(counts, "retailer", "left")
           .join(summary_table_html(summary), "retailer", "left"))
    return out.select(
        "retailer", "as_of",
        F.concat(F.lit("CI "), F.col("retailer"), F.lit(": "),
                 F.coalesce(F.date_format("as_of", "dd-MMM-yy"), F.lit(""))).alias("subject"),
        F.coalesce(F.col("item_count"), F.lit(0)).cast("bigint").alias("item_count"),
        F.coalesce(F.col("body_html"), F.lit(empty)).alias("body_html"))


def run_counts(storefronts: DataFrame, changes: DataFrame, history: DataFrame) -> DataFrame:
    """Headline counts: changes per retailer, stored and new posts per page."""
    per_retailer = changes.groupBy("retailer").agg(F.count(F.lit(1)).alias("n"))
    change_rows = (storefronts.select("retailer").join(per_retailer, "retailer", "left")
                   .select(F.lit("changes").alias("measure"), F.col("retailer").alias("name"),
                           F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
    pages = history.groupBy("page_url").agg(F.count(F.lit(1)).alias("rows"),
                                            F.count_if(F.col("if_new") == 1).alias("new"))
    stored = pages.select(F.lit("history_posts").alias("measure"), F.col("page_url").alias("name"),
                          F.col("rows").cast("bigint").alias("n"))
    new = pages.select(F.lit("new_posts").alias("measure"), F.col("page_url").alias("name"),
                       F.col("new").cast("bigint").alias("n"))
    return change_rows.unionByName(stored).unionByName(new)
