"""shelfwatch: retail listing and competitor post monitoring on Apache Spark.

The library turns captured web pages (shop search results and competitors'
social pages) into product snapshots, weekly change logs, post histories,
summaries and alert messages.  Every job is a lazy DataFrame plan; the only
Python that runs inside tasks is the HTML record extractor, which Spark feeds
with Arrow batches through ``mapInArrow``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
