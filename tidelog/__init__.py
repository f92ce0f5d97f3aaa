"""tidelog: keyed event logs and changelog tables as Spark jobs.

The library turns raw keyed logs (records of ``seq, log_time, key, value``)
into the tables and update streams that keyed stream processing produces:
word counts, latest-value tables with deletes, retracting group counts,
running balances and as-of enrichment.  Everything is expressed with the
DataFrame API so Catalyst plans it; Python runs on executors only in some of
the corpus jobs of ``tidelog.llm``.
"""

__version__ = "0.1.0"
