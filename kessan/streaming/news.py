"""Keep each company's officer-news verdict current as news responses stream in.

Each landed news response is one fetch of one company's feed, complete in
itself, so its verdict needs no other row: a micro-batch is parsed, graded
and reduced to one verdict per fetch inside the batch. The per-code state
table then keeps, for each code, the verdict of its newest fetch; a fetch that
arrives out of order (older than the stored one) does not replace it, and a
replayed batch changes nothing. Each batch writes a new committed state
version named by its batch id; state grows with the number of companies.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kessan import schemas
from kessan.functions.columns import literal_table, start_of_next_day
from kessan.operators import headlines as hl
from kessan.plans.storage import FileSystem
from kessan.sources import news

VERDICT_COLUMNS = ("code", "fetched_at", "n_items", "verdict")
VERDICT_SCHEMA = "code string, fetched_at timestamp_ntz, n_items int, verdict string"


def read_verdict_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest committed verdict table: one row per code."""
    fs = FileSystem(spark)
    done = sorted(name for name, is_dir, _, _ in fs.children(state_dir)
                  if is_dir and fs.exists(f"{state_dir}/{name}/_SUCCESS"))
    if not done:
        return literal_table(spark, [], VERDICT_SCHEMA)
    return spark.read.parquet(f"{state_dir}/{done[-1]}").select(*VERDICT_COLUMNS)


def newest_per_code(verdicts: DataFrame) -> DataFrame:
    """The verdict of each code's newest fetch."""
    best = F.max_by(F.struct(*VERDICT_COLUMNS[1:]), F.col("fetched_at"))
    return verdicts.groupBy("code").agg(best.alias("v")).select("code", "v.*")


def start_news_alert_stream(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                            until: dt.date | None = None, files_per_batch: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Stream landed news responses into the per-code verdict table at state_dir.

    until: fetches after the end of this day are ignored (None: none are).
    """
    r = spark.readStream.schema(schemas.NEWS_FEEDS)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    stream = r.parquet(landing_dir)
    if until is not None:
        stream = stream.filter(F.col("fetched_at") < start_of_next_day(until))

    def update(batch: DataFrame, batch_id: int) -> None:
        fetched = hl.fetch_verdicts(news.parse_news_feeds(batch))
        merged = newest_per_code(read_verdict_state(spark, state_dir).unionByName(fetched))
        merged.write.mode("errorifexists").parquet(f"{state_dir}/{batch_id:010d}-{uuid.uuid4().hex}")

    w = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
