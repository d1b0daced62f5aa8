"""Post-monitor jobs: competitor page polls against the stored post history.

A run takes each page's latest poll (non-empty html, latest capture time),
extracts its posts, resolves their dates, finds the ones the history has not
seen, merges them into a new history version and raises one digest per page
with new posts.  Only the chosen polls are parsed: the choice is made on the
poll metadata and semi-joined to the scan before the parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import extract, posts
from shelfwatch.plans import common, reports as report_jobs
from shelfwatch.session import dataset_dir
from shelfwatch.sources import sinks
from shelfwatch.sources.tables import Tables, read_post_history


def _records(spark: SparkSession, root: str, latest_only: bool) -> DataFrame:
    pages = Tables(spark, root).social_pages
    if latest_only:
        pages = pages.join(posts.latest_polls(pages), "capture_id", "left_semi")
    return extract.social_records(pages)


def extract_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts of every social capture: page name, date label, canonical link and text."""
    return extract.extract_posts(_records(spark, root, False))


def extract_page_profile(spark: SparkSession, root: str) -> DataFrame:
    """Cover image link and first article's page name of every social capture."""
    return extract.page_profile(_records(spark, root, False))


def compose_post_text(spark: SparkSession, root: str) -> DataFrame:
    """Post text of every article, nested ones included."""
    return extract.article_texts(_records(spark, root, False))


def canonical_post_links(spark: SparkSession, root: str) -> DataFrame:
    """Canonical post address of every article with a link."""
    return extract.canonical_post_links(_records(spark, root, False))


def resolve_post_dates(spark: SparkSession, root: str) -> DataFrame:
    """Calendar date of every post's date label, using its capture time as now."""
    resolved = posts.with_resolved_dates(extract.extract_posts(_records(spark, root, False)))
    return resolved.select("capture_id", "card_idx", "post_date", "captured_at", "post_date_refined")


def latest_records(spark: SparkSession, root: str) -> DataFrame:
    """Posts and profile of each page's latest poll, parsed once for all later steps."""
    return common.stage(_records(spark, root, True), spark, root, "latest_polls")


def latest_batch(spark: SparkSession, root: str, records: DataFrame | None = None) -> DataFrame:
    """Posts of each page's latest poll with resolved dates."""
    records = _records(spark, root, True) if records is None else records
    return posts.with_resolved_dates(extract.extract_posts(records))


def unseen_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts of the latest polls the history has not seen."""
    return posts.unseen_posts(latest_batch(spark, root), Tables(spark, root).post_sheet)


def merged_history(spark: SparkSession, root: str, records: DataFrame | None = None,
                   history: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(merged history, unseen rows, polled pages) of the latest polls.

    ``history`` is the history to extend; the stored post sheet by default.
    """
    t = Tables(spark, root)
    history = t.post_sheet if history is None else history
    unseen = common.stage(posts.unseen_posts(latest_batch(spark, root, records), history), spark, root, "unseen")
    polled = posts.polled_pages(t.social_pages)
    return posts.merge_post_history(history, unseen, polled), unseen, polled


def merge_post_history(spark: SparkSession, root: str) -> DataFrame:
    """History with the latest polls merged in."""
    return merged_history(spark, root)[0]


def select_new_posts(spark: SparkSession, root: str) -> DataFrame:
    """Rows flagged new on the pages just polled."""
    merged, _, polled = merged_history(spark, root)
    return posts.select_new_posts(merged, polled)


def post_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Headline of every stored post."""
    return posts.post_headlines(Tables(spark, root).post_sheet)


def _digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the latest polls against the stored post sheet."""
    records = latest_records(spark, root)
    unseen = posts.unseen_posts(latest_batch(spark, root, records), Tables(spark, root).post_sheet)
    return common.stage(posts.post_digest(unseen, extract.page_profile(records)), spark, root, "post_digests")


def post_digest(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """One digest per page with new posts in its latest poll, also written to the outbox."""
    digests = _digests(spark, root)
    sinks.sink_outbox(post_messages(digests), dataset_dir(spark, root, "outbox/post_digest"),
                      run_id or str(_poll_version(spark, root)))
    return digests


def post_realerts(spark: SparkSession, root: str) -> DataFrame:
    """Posts stored under more than one resolved date."""
    return posts.post_realerts(Tables(spark, root).post_sheet)


def page_post_activity(spark: SparkSession, root: str) -> DataFrame:
    """Posts per page and week in the stored history."""
    return posts.page_post_activity(Tables(spark, root).post_sheet)


def post_cadence_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Weeks in which a page posted far more or less than its median."""
    return posts.post_cadence_alerts(Tables(spark, root).post_sheet)


def approx_distinct_posts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and estimated distinct posts per page in the stored history."""
    return posts.approx_distinct_posts(Tables(spark, root).post_sheet)


def load_post_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history with its declared schema; empty when there is none."""
    return read_post_history(spark, f"{root.rstrip('/')}/post_sheet.parquet")


def _poll_version(spark: SparkSession, root: str) -> int:
    """Version number of a run: the largest capture id among the polls it applies.

    Re-running the same polls rewrites the same version instead of adding one.
    """
    pages = Tables(spark, root).social_pages
    row = pages.where(extract.nonempty_html()).agg(F.max("capture_id").alias("v")).first()
    return int(row["v"] or 0)


def sink_post_history(spark: SparkSession, root: str) -> DataFrame:
    """Store the merged history as a new complete version and read the latest version back."""
    merged, _, _ = merged_history(spark, root)
    base = dataset_dir(spark, root, "post_history")
    sinks.sink_post_history(merged, base, _poll_version(spark, root))
    return sinks.read_post_history_version(spark, base)


def post_messages(digests: DataFrame, topic: Column | None = None) -> DataFrame:
    """Outbox rows of post digests; the topic is the page unless given."""
    return digests.select(
        F.lit("post").alias("kind"), (F.col("page_url") if topic is None else topic).alias("topic"),
        F.concat(F.lit("New posts: "), F.coalesce("page", "page_url"), F.lit(" ("),
                 F.col("item_count").cast("string"), F.lit(")")).alias("subject"),
        "item_count", "body_html")


def post_monitor_run(spark: SparkSession, root: str, run_id: str | None = None,
                     history: DataFrame | None = None) -> DataFrame:
    """Whole post-monitor run: new history version, outbox digests, history returned.

    ``history`` carries on from another history than the stored post sheet, such as
    the version that the last run wrote.  The run is named after its latest poll.
    """
    records = latest_records(spark, root)
    merged, unseen, _ = merged_history(spark, root, records, history)
    base = dataset_dir(spark, root, "post_history")
    poll = _poll_version(spark, root)
    sinks.sink_post_history(merged, base, poll)
    sinks.sink_outbox(post_messages(posts.post_digest(unseen, extract.page_profile(records))),
                      dataset_dir(spark, root, "outbox/posts"), run_id or str(poll))
    return sinks.read_post_history_version(spark, base)


def sink_outbox(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Write the run's shop change digests and page post digests to the outbox and read them back.

    The run is named after the latest shop run and the latest poll.
    """
    digests, run_date = report_jobs.change_digests(spark, root)
    messages = report_jobs.change_messages(digests).unionByName(post_messages(_digests(spark, root)))
    run_id = run_id or f"{run_date}-{_poll_version(spark, root)}"
    path = dataset_dir(spark, root, "outbox/all")
    sinks.sink_outbox(messages, path, run_id)
    return sinks.read_outbox(spark, path, run_id)

