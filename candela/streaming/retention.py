"""Removing superseded versions of the feed's tables while they are being read.

Every batch adds a version of the dates that it touches, so the tables grow
with the number of batches, not of bars.  The process that runs the stream
removes the versions that it wrote itself once later ones are current.  Readers
hold a pin, a small file that names the newest batch at their start: versions
that were current then, or later, stay until the pin is gone.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.sources.sinks import hadoop_path
from candela.streaming.feed_tables import feed_paths, read_feed, read_versions

#: A pin older than this belongs to a reader that died.
PIN_SECONDS = 24 * 3600


@contextmanager
def pinned_feed(spark: SparkSession, out_dir: str) -> Iterator[Callable[[str], DataFrame]]:
    """Read several of the feed's tables, or one for long, without losing files to a clean-up.

    Yields a function that takes a table's name, like ``read_feed``.
    """
    newest = read_versions(spark, out_dir).agg(F.max("batch")).first()[0]
    files, pin = hadoop_path(spark, f"{out_dir}/readers/{newest}-{uuid.uuid4().hex}")
    files.create(pin).close()
    try:
        yield lambda name: read_feed(spark, out_dir, name)
    finally:
        files.delete(pin, False)


def oldest_pin(spark: SparkSession, out_dir: str) -> float:
    """The oldest batch that a live reader started from, or infinity."""
    files, folder = hadoop_path(spark, f"{out_dir}/readers")
    if not files.exists(folder):
        return float("inf")
    live = [f for f in files.listStatus(folder) if f.getModificationTime() > 1000 * (time.time() - PIN_SECONDS)]
    return min((int(f.getPath().getName().split("-")[0]) for f in live), default=float("inf"))


class Retention:
    """Remembers which batches this process published, and removes those of their versions that nobody needs any more."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.spark, self.out_dir = spark, out_dir
        self.own: set[int] = set()
        self.removed: set[tuple[dt.date, int]] = set()

    def clean(self) -> dict[dt.date, int]:
        """Remove superseded versions and return their number by date.

        Call it between batches.  A version goes when a later one of its date
        is current and was so when the oldest reader started.  Whatever the
        moment of a stop, current versions are untouched.
        """
        paths = feed_paths(self.out_dir)
        versions = read_versions(self.spark, self.out_dir).orderBy("session_date", "batch").collect()  # one row per date and batch
        limit, removed = oldest_pin(self.spark, self.out_dir), Counter()
        for old, new in zip(versions, versions[1:]):
            version = old["session_date"], old["batch"]
            if old["session_date"] == new["session_date"] and new["batch"] <= limit and old["batch"] in self.own and version not in self.removed:
                for name in set(paths) - {"versions"}:
                    files, folder = hadoop_path(self.spark, f"{paths[name]}/session_date={version[0]}/batch={version[1]}")
                    files.delete(folder, True)
                self.removed.add(version)
                removed[version[0]] += 1
        return dict(removed)
