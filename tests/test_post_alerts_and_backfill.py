"""Catching up on missed post-monitor runs, and unusual weeks; the pages and posts are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from statistics import median

import pytest

from shelfwatch import schemas
from shelfwatch.operators import posts
from shelfwatch.plans import backfill
from shelfwatch.sources import sinks

DAY = dt.datetime(2026, 9, 1)


def page(*captions):
    articles = (f'<div role="article"><strong>Acme</strong><a class="when" aria-label="5 March 2026" href="https://s.example/{c}?q=1">x</a>'
                f'<div class="caption">{c}</div></div>' for c in captions)
    return f"<html><body>{''.join(articles)}</body></html>"


def at(day, hour):
    return DAY + dt.timedelta(days=day, hours=hour)


# The second poll of pa on the first day counts, also as it arrived before the first; pb has no poll on the second day.
POLLS = [
    (2, "pa", at(0, 9), page("never polled last")),
    (1, "pa", at(0, 20), page("one", "two")),
    (3, "pb", at(0, 8), page("one")),
    (4, "pa", at(1, 8), page("two", "three", "three")),
    (5, "pb", at(1, 9), None),
    (6, "pa", at(3, 8), page("two")),
    (7, "pb", at(3, 8), page()),
    (8, "pc", at(3, 8), page()),
]
STORED = [("one\n", "5 March 2026", dt.date(2026, 3, 5), "https://s.example/one", "Acme", "pa", 1, DAY)]
RUNS = [(0, "pa", 1, 2), (0, "pb", 1, 1), (1, "pa", 2, 4), (3, "pa", 0, 4), (3, "pb", 0, 1), (3, "pc", 0, 0)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("polls"))
    spark.createDataFrame(POLLS, schemas.SOCIAL_PAGES).write.parquet(f"{root}/social_pages.parquet")
    spark.createDataFrame(STORED, schemas.POST_HISTORY).write.parquet(f"{root}/post_sheet.parquet")
    return root


def expected():
    return [((DAY + dt.timedelta(days=d)).date(), *rest) for d, *rest in RUNS]


def test_a_stopped_backfill_goes_on_where_it_was(spark, tables, tmp_path, monkeypatch):
    whole = backfill.post_monitor_backfill(spark, tables, str(tmp_path / "whole"))
    assert sorted(map(tuple, whole.collect())) == expected()

    base, write = str(tmp_path / "stopped"), sinks.sink_post_history

    def fail_on_second_day(history, folder, version=None):
        if version == 20260902:
            raise OSError("stopped by the test")
        return write(history, folder, version)

    monkeypatch.setattr(sinks, "sink_post_history", fail_on_second_day)
    with pytest.raises(OSError):
        backfill.post_monitor_backfill(spark, tables, base)
    assert sinks.history_versions(spark, f"{base}/history") == [20260901]
    monkeypatch.undo()
    again = backfill.post_monitor_backfill(spark, tables, base)
    assert sorted(map(tuple, again.collect())) == expected()
    assert sinks.history_versions(spark, f"{base}/history") == [20260901, 20260902, 20260904]
    rows = [sorted(map(str, sinks.read_post_history_version(spark, str(b)).collect())) for b in (f"{base}/history", tmp_path / "whole" / "history")]
    assert rows[0] == rows[1] and len(rows[0]) == 5
    messages = [sorted(map(str, spark.read.parquet(str(b)).collect())) for b in (f"{base}/outbox", tmp_path / "whole" / "outbox")]
    assert messages[0] == messages[1] and len(messages[0]) == 3
    # Nothing is missed now, so nothing is added.
    backfill.post_monitor_backfill(spark, tables, base)
    assert sinks.history_versions(spark, f"{base}/history") == [20260901, 20260902, 20260904]


def test_post_cadence(spark):
    pick = random.Random(6)
    start, rows = dt.date(2026, 1, 1), []
    for name, weeks, most in (("busy", 25, 6), ("quiet", 25, 1), ("short", 8, 9), ("late", 0, 3)):
        for k in range(60 if weeks else 2):
            day = start + dt.timedelta(pick.randrange(7 * weeks) if weeks else 400)
            if most > 1 or k < 9:
                for later in range(pick.randrange(1, 3)):
                    rows.append(("t", "", day + dt.timedelta(30 * later), f"{name}/{k}", name, name, 0, dt.datetime(2026, 6, 24, 5)))
    rows += [("t", "", None, "busy/undated", "busy", "busy", 0, DAY - dt.timedelta(90))] + rows[:50]
    first = {}
    for _, _, day, url, _, name, *_ in rows:
        if day:
            first[name, url] = min(day, first.get((name, url), day))
    counts = defaultdict(lambda: defaultdict(int))
    for (name, _), day in first.items():
        counts[name][day - dt.timedelta(day.weekday())] += 1
    want = set()
    for name, weekly in counts.items():
        week, before = min(weekly), []
        while week + dt.timedelta(7) <= dt.date(2026, 6, 24):
            n = weekly.get(week, 0)
            if len(before) >= 8:
                middle = median(before[-8:])
                if n > 2 * middle or n < middle / 2:
                    want.add((name, week, n, middle, n > 2 * middle))
            before.append(n)
            week += dt.timedelta(7)
    got = posts.post_cadence_alerts(spark.createDataFrame(rows, schemas.POST_HISTORY)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 5
