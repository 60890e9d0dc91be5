"""Streaming jobs over export batches landing in a folder.

Sources are Structured Streaming file sources over a landing folder, one or
more Parquet files per export batch; the file source processes files oldest
first and records its progress in the checkpoint, so a restarted job resumes
where it stopped.  Every job runs with ``trigger(availableNow=True)``: it
processes what has landed, in as many micro-batches as ``max_files_per_trigger``
allows, and stops; scheduled again, it picks up new files only.

Exactly-once results come from Spark's checkpointed source offsets and state
store, and from batch-numbered writes: every micro-batch writes its output to
its own folder or upsert batch, which a replay of that micro-batch overwrites.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buyagain.functions.columns import listing_days
from buyagain.operators.activity import purchase_days
from buyagain.operators.cleaning import dedup_first, fill_constant
from buyagain.operators.features import GENDER_CODES
from buyagain.plans import tables as tb
from buyagain.plans.ingest import checked_rows, quarantine_part, typed_part
from buyagain.schema import EXPORT_TEXT_SCHEMA, ORDER_LINE_SCHEMA
from buyagain.sources.tables import missing_as_null
from buyagain.streaming.fills import BLOCK_ROWS, OrderedFill
from buyagain.streaming.tables import BATCH, DELETED, UpsertLog

ORDER_LINE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_LINE_SCHEMA.fields)

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines as they land (Parquet, declared schema), oldest files first."""
    reader = spark.readStream.schema(ORDER_LINE_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def export_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw export rows as their files land, under the all-text schema."""
    reader = spark.readStream.schema(EXPORT_TEXT_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    _run(stream.writeStream.foreachBatch(fn), checkpoint)


# ----------------------------------------------------------------------------- order deduplication


def stream_order_dedup(lines: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Each order once: the line with the smallest (batch_date, line_seq), appended to a Parquet table.

    A streaming aggregation keeps, per order, its smallest line and the first
    and last micro-batch times it was seen, in Spark's state store.  Lines
    arrive in batch order, so an order's first micro-batch already holds its
    first line; each micro-batch appends only the orders seen for the first
    time (first seen = last seen), into its own folder, which a replay of the
    same micro-batch overwrites.  Everything runs in the JVM.  The state holds
    one line per order for good, so it is kept on the executors' disks.
    """
    columns = ORDER_LINE_SCHEMA.fieldNames()
    rest = [c for c in columns if c not in ("batch_date", "line_seq", "order_id")]
    firsts = (
        lines.withColumn("_seen", F.current_timestamp())
        .groupBy("order_id")
        .agg(
            F.min(F.struct("batch_date", "line_seq", *rest)).alias("_first"),
            F.min("_seen").alias("_first_seen"),
            F.max("_seen").alias("_last_seen"),
        )
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_first_seen") == F.col("_last_seen")).select("order_id", "_first.*")
        new.select(*columns).write.mode("overwrite").parquet(f"{out_path}/{BATCH}={int(batch_id)}")

    spark = lines.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DISK_STATE_STORE)
    try:
        _run(firsts.writeStream.outputMode("update").foreachBatch(emit), checkpoint)
    finally:
        spark.conf.set(STATE_STORE, before)
    return spark.read.parquet(out_path).select(*columns)


# ----------------------------------------------------------------------------- running per-customer counts


def stream_customer_order_counts(lines: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Running distinct-order count and first and last pay time per customer, upserted into a keyed table.

    Every micro-batch records the (customer, order) pairs it sees for the
    first time; a customer's count grows by its new pairs, and its pay-time
    range widens by the batch's lines.  Repeated lines and further lines of a
    known order add nothing; late lines still count.
    """
    spark = lines.sparkSession
    pairs = UpsertLog(spark, f"{table_path}/pairs", ["customer_id", "order_id"], "customer_id bigint, order_id bigint")
    counts = UpsertLog(
        spark,
        f"{table_path}/counts",
        ["customer_id"],
        "customer_id bigint, order_count bigint, first_pay_time timestamp_ntz, last_pay_time timestamp_ntz",
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        known = batch.where(F.col("customer_id").isNotNull())
        new_pairs = known.select("customer_id", "order_id").distinct()
        earlier = pairs.read(before_batch=batch_id, touched=new_pairs)
        if earlier is not None:
            new_pairs = new_pairs.join(earlier, on=["customer_id", "order_id"], how="left_anti")
        pairs.write(new_pairs, batch_id)
        added = spark.read.parquet(f"{pairs.path}/{BATCH}={batch_id}").groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("_new")
        )
        delta = known.groupBy("customer_id").agg(F.min("order_pay_time").alias("_lo"), F.max("order_pay_time").alias("_hi"))
        delta = delta.join(added, on="customer_id", how="left")
        stored = counts.read(before_batch=batch_id, touched=known)
        if stored is not None:
            delta = delta.join(stored, on="customer_id", how="left")
        else:
            delta = delta.select(
                "*",
                F.lit(None).cast("long").alias("order_count"),
                F.lit(None).cast("timestamp_ntz").alias("first_pay_time"),
                F.lit(None).cast("timestamp_ntz").alias("last_pay_time"),
            )
        merged = delta.select(
            "customer_id",
            (F.coalesce("order_count", F.lit(0)) + F.coalesce("_new", F.lit(0))).cast("long").alias("order_count"),
            F.least("first_pay_time", "_lo").alias("first_pay_time"),
            F.greatest("last_pay_time", "_hi").alias("last_pay_time"),
        )
        counts.write(merged, batch_id)

    _for_each_batch(lines, merge, checkpoint)
    return counts.read()


# ----------------------------------------------------------------------------- daily totals


def daily_totals(lines: DataFrame) -> DataFrame:
    """Per pay date: distinct orders, distinct non-null customers, and items over those orders, each once."""
    paid = lines.where(F.col("order_pay_time").isNotNull()).withColumn("pay_date", F.to_date("order_pay_time"))
    counts = paid.groupBy("pay_date").agg(
        F.count_distinct("order_id").alias("n_orders"), F.count_distinct("customer_id").alias("n_customers")
    )
    items = (
        paid.groupBy("pay_date", "order_id")
        .agg(F.max("order_total_num").alias("_items"))
        .groupBy("pay_date")
        .agg(F.coalesce(F.sum("_items"), F.lit(0)).cast("long").alias("total_items"))
    )
    return counts.join(items, on="pay_date", how="inner")


def stream_daily_purchases(lines: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Daily totals kept current: each micro-batch rewrites the rows of the pay dates it touched.

    The lines are kept in a table partitioned by pay date; a micro-batch
    appends its lines there and recomputes only the touched dates (partition
    pruning), so a line arriving 150 days late changes its own day's row.
    """
    spark = lines.sparkSession
    kept = f"{folder}/lines"
    table = UpsertLog(spark, f"{folder}/daily", ["pay_date"])
    columns = ["order_id", "customer_id", "order_pay_time", "order_total_num"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        paid = batch.where(F.col("order_pay_time").isNotNull()).select(
            *columns, F.to_date("order_pay_time").alias("pay_date"), F.lit(batch_id).cast("long").alias(BATCH)
        )
        paid.write.mode("overwrite").partitionBy("pay_date", BATCH).option("partitionOverwriteMode", "dynamic").parquet(kept)
        # The touched pay dates: at most one per calendar day in the batch, used for partition pruning.
        days = [r[0] for r in paid.select("pay_date").distinct().collect()]
        if not days:
            return
        history = spark.read.parquet(kept).where(F.col("pay_date").isin(days) & (F.col(BATCH) <= batch_id))
        table.write(daily_totals(history.drop("pay_date", BATCH)), batch_id)

    _for_each_batch(lines, merge, checkpoint)
    return table.read()


# ----------------------------------------------------------------------------- new customers per batch


def stream_new_customers(lines: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Per export batch date: lines received and customers seen for the first time.

    A customer's first batch is decided against the customers recorded by
    earlier micro-batches; the record and the per-batch counts are written per
    micro-batch, so a replayed micro-batch overwrites its own output.  The lines
    of one batch date may come in several micro-batches: each keeps its own part
    of the counts, and the parts are summed.
    """
    spark = lines.sparkSession
    seen = UpsertLog(spark, f"{table_path}/seen", ["customer_id"], "customer_id bigint, first_batch_date date")
    counts = UpsertLog(spark, f"{table_path}/counts", ["batch_date", "part"], "batch_date date, n_lines bigint, n_new_customers bigint, part bigint")

    def merge(batch: DataFrame, batch_id: int) -> None:
        firsts = (
            batch.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.min("batch_date").alias("first_batch_date"))
        )
        earlier = seen.read(before_batch=batch_id, touched=firsts)
        if earlier is not None:
            firsts = firsts.join(earlier.select("customer_id"), on="customer_id", how="left_anti")
        seen.write(firsts, batch_id)
        new = seen.spark.read.parquet(f"{seen.path}/{BATCH}={batch_id}")
        per_batch = batch.groupBy("batch_date").agg(F.count(F.lit(1)).alias("n_lines"))
        new_per_batch = new.groupBy(F.col("first_batch_date").alias("batch_date")).agg(
            F.count(F.lit(1)).alias("n_new_customers")
        )
        counts.write(
            per_batch.join(new_per_batch, on="batch_date", how="left")
            .fillna(0, subset=["n_new_customers"])
            .withColumn("part", F.lit(batch_id).cast("long")),
            batch_id,
        )

    _for_each_batch(lines, merge, checkpoint)
    return counts.read().groupBy("batch_date").agg(
        F.sum("n_lines").cast("long").alias("n_lines"), F.sum("n_new_customers").cast("long").alias("n_new_customers")
    )


# ----------------------------------------------------------------------------- repurchase labels


def stream_repurchase_labels(lines: DataFrame, table_path: str, checkpoint: str, horizon_days: int = 180) -> DataFrame:
    """Per customer: first pay date and whether a later purchase followed within the horizon, kept current.

    State per customer is its two smallest distinct pay times; a micro-batch's
    own two smallest are merged with the stored ones for the customers it
    touched, and the merged pair is upserted.
    """
    spark = lines.sparkSession
    table = UpsertLog(spark, table_path, ["customer_id"], "customer_id bigint, t1 timestamp_ntz, t2 timestamp_ntz")

    def two_smallest(times: DataFrame) -> DataFrame:
        w = Window.partitionBy("customer_id").orderBy("order_pay_time")
        ranked = times.withColumn("_k", F.dense_rank().over(w)).where(F.col("_k") <= 2)
        return ranked.groupBy("customer_id").agg(
            F.min(F.when(F.col("_k") == 1, F.col("order_pay_time"))).alias("t1"),
            F.min(F.when(F.col("_k") == 2, F.col("order_pay_time"))).alias("t2"),
        )

    def merge(batch: DataFrame, batch_id: int) -> None:
        times = batch.where(F.col("customer_id").isNotNull() & F.col("order_pay_time").isNotNull()).select(
            "customer_id", "order_pay_time"
        )
        stored = table.read(before_batch=batch_id, touched=times)
        if stored is not None:
            old = stored.select("customer_id", F.col("t1").alias("order_pay_time")).unionByName(
                stored.where(F.col("t2").isNotNull()).select("customer_id", F.col("t2").alias("order_pay_time"))
            )
            times = times.unionByName(old)
        table.write(two_smallest(times), batch_id)

    _for_each_batch(lines, merge, checkpoint)
    state = table.read()
    first = F.to_date("t1")
    second = F.to_date("t2")
    repurchase = F.when(second <= F.date_add(first, horizon_days), second)
    return state.select(
        "customer_id",
        first.alias("first_pay_date"),
        repurchase.alias("repurchase_date"),
        repurchase.isNotNull().cast("int").alias("repurchased_180"),
    )


# ----------------------------------------------------------------------------- clean orders by merge


def merge_clean_orders(orders_table: UpsertLog, batch: DataFrame, batch_id: int) -> DataFrame:
    """Merge one batch of lines into the order table: new orders go in, a smaller line_seq replaces.

    Returns the orders whose stored line changed in this batch.
    """
    candidates = dedup_first(batch, ("order_id",), "line_seq")
    stored = orders_table.read(before_batch=batch_id, touched=candidates)
    if stored is not None:
        current = stored.select("order_id", F.col("line_seq").alias("_stored_seq"))
        candidates = candidates.join(current, on="order_id", how="left").where(
            F.col("_stored_seq").isNull() | (F.col("line_seq") < F.col("_stored_seq"))
        ).select(*batch.columns)
    orders_table.write(candidates, batch_id)
    return candidates


def stream_customer_features(
    lines: DataFrame,
    orders_path: str,
    features_path: str,
    checkpoint: str,
    score_cutoff: dt.date,
    train_cutoff: dt.date,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep the scoring table current as batches land, rebuilding only the customers a batch affects.

    Each micro-batch merges its lines into the raw order table (smallest
    line_seq per order) and into a copy cut by customer.  Of the file-order
    fills only the gender feeds the scoring table; :class:`OrderedFill` refills
    the blocks of positions that the micro-batch touches and names the customers
    whose filled gender may differ.  Their features and those of the merged
    orders' customers are rebuilt from their own orders and upserted, and
    customers left without history orders are deleted.  When the training
    gender categories change, every customer is rebuilt.
    """
    spark = lines.sparkSession
    raw_orders = UpsertLog(spark, orders_path, ["order_id"], ORDER_LINE_DDL)
    history = UpsertLog(
        spark, f"{features_path}_orders", ["customer_id", "order_id"], ORDER_LINE_DDL, bucket_by=["customer_id"]
    )
    gender = OrderedFill(spark, f"{features_path}_gender_fill", "customer_gender", "int", block_rows)
    modes = UpsertLog(spark, f"{features_path}_training_modes", ["customer_id"], "customer_id bigint, gender_mode int")
    vocab = UpsertLog(spark, f"{features_path}_categories", ["name"], "name string, codes string")
    features = UpsertLog(spark, features_path, ["customer_id"])

    def clean(orders: DataFrame) -> DataFrame:
        return fill_constant(gender.apply(orders)).withColumns(
            {
                "order_pay_date": F.to_date("order_pay_time"),
                "goods_time": listing_days("goods_list_time", "goods_delist_time"),
            }
        )

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_clean_orders(raw_orders, batch, batch_id)
        changed = missing_as_null(spark.read.parquet(f"{raw_orders.path}/{BATCH}={batch_id}").drop(DELETED))
        stored = raw_orders.read(before_batch=batch_id, touched=changed)
        replaced = changed.limit(0) if stored is None else missing_as_null(stored)
        refilled = gender.update(changed, replaced, batch_id)
        affected = refilled.union(changed.select("customer_id")).union(replaced.select("customer_id"))
        affected = affected.where(F.col("customer_id").isNotNull()).distinct().persist()
        known = F.col("customer_id").isNotNull()
        left = replaced.where(known).join(changed, ["customer_id", "order_id"], "left_anti")
        history.write(changed.where(known), batch_id, deleted=left)
        affected_orders = clean(history.read(touched=affected))
        train_modes = tb.history_features(affected_orders, train_cutoff, None, with_label=False).select(
            "customer_id", "gender_mode"
        )
        modes.write(
            train_modes, batch_id, deleted=affected.join(train_modes, on="customer_id", how="left_anti")
        )
        categories = sorted(
            int(r[0]) for r in modes.read().where(F.col("gender_mode").isin(*GENDER_CODES)).select("gender_mode").distinct()
            .collect()
        )
        codes = ",".join(str(c) for c in categories)
        before = vocab.read(before_batch=batch_id)
        previous = None if before is None else (before.first() or [None, None])[1]
        vocab.write(spark.createDataFrame([("gender", codes)], "name string, codes string"), batch_id)
        if previous is not None and previous != codes:
            everyone = history.read()
            rebuild, scope = clean(everyone), everyone.select("customer_id").union(affected).distinct()
        else:
            rebuild, scope = affected_orders, affected
        fresh = tb.gender_indicators(tb.history_features(rebuild, score_cutoff, None, with_label=False), categories)
        gone = scope.join(fresh.select("customer_id"), on="customer_id", how="left_anti")
        features.write(fresh, batch_id, deleted=gone)
        affected.unpersist()

    _for_each_batch(lines, merge, checkpoint)
    return features.read()


def upsert_clean_orders(lines: DataFrame, orders_path: str, checkpoint: str) -> DataFrame:
    """Merge order lines batch by batch into a table holding each order's smallest-line_seq line.

    The stream's checkpoint records which export files were merged, so a
    restart resumes with the first uncommitted batch; ``<orders_path>_commits``
    records the last batch date each micro-batch committed.  Replaying a
    committed batch rewrites the same rows.
    """
    spark = lines.sparkSession
    table = UpsertLog(spark, orders_path, ["order_id"], ORDER_LINE_DDL)
    commits = UpsertLog(spark, f"{orders_path}_commits", ["last_batch_date"], "last_batch_date date")

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_clean_orders(table, batch, batch_id)
        commits.write(batch.agg(F.max("batch_date").alias("last_batch_date")), batch_id)

    _for_each_batch(lines, merge, checkpoint)
    return table.read()


def last_committed_batch_date(spark: SparkSession, orders_path: str) -> dt.date | None:
    """The newest batch date merged into the order table, or None before the first batch."""
    commits = UpsertLog(spark, f"{orders_path}_commits", ["last_batch_date"], "last_batch_date date").read()
    return None if commits is None else commits.agg(F.max("last_batch_date")).first()[0]


# ----------------------------------------------------------------------------- export ingestion


def stream_ingest_export(rows: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Type export files as they land; quarantine failing rows; each file's rows exactly once.

    Rows already committed by an earlier micro-batch (a file delivered again)
    are skipped by key; typed rows, quarantined rows and the processed-file
    record are written per micro-batch, so a replay overwrites its own output.
    """
    spark = rows.sparkSession
    key = ["export_file", "line_no"]
    typed = UpsertLog(spark, f"{folder}/typed", key)
    quarantine = UpsertLog(spark, f"{folder}/quarantine", key)
    files = UpsertLog(spark, f"{folder}/processed_files", ["export_file"], "export_file string, rows bigint")

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = batch
        for done in (table.read(before_batch=batch_id, touched=batch) for table in (typed, quarantine)):
            if done is not None:
                fresh = fresh.join(done.select(*key), on=key, how="left_anti")
        checked = checked_rows(fresh).persist()
        typed.write(typed_part(checked), batch_id)
        quarantine.write(quarantine_part(checked), batch_id)
        checked.unpersist()
        files.write(batch.groupBy("export_file").agg(F.count(F.lit(1)).alias("rows")), batch_id)

    _for_each_batch(rows, merge, checkpoint)
    return typed.read()


# ----------------------------------------------------------------------------- lapsed customers


def stream_lapsed_customers(lines: DataFrame, folder: str, checkpoint: str, horizon_days: int = 180) -> DataFrame:
    """(customer_id, last_pay_date, lapse_date, return_date): every time a customer bought nothing for the horizon.

    The stream's clock is the latest purchase date so far. Each customer has a row with its purchase dates
    and lapses. A purchase that is a customer's last one also leaves a reminder in the folder of the day on
    which it would lapse. When the clock moves on, a micro-batch opens the folders of the days that passed
    and the rows of those customers and of its own ones, and no others. So a lapse is stored in the
    micro-batch that reaches its day, and a late line changes the lapses of its customer.
    """
    spark = lines.sparkSession
    lapse = "struct<last_pay_date:date,lapse_date:date,return_date:date>"
    customers = UpsertLog(spark, f"{folder}/customers", ["customer_id"], f"customer_id bigint, days array<date>, lapses array<{lapse}>")
    clock = UpsertLog(spark, f"{folder}/clock", ["name"], "name string, latest date")
    reminders = f"{folder}/reminders"

    def merge(batch: DataFrame, batch_id: int) -> None:
        bought = purchase_days(batch).groupBy("customer_id").agg(F.collect_set("day").alias("new"))
        last = clock.read(before_batch=batch_id)
        before = last.first()["latest"] if last is not None else None
        newest = bought.agg(F.max(F.array_max("new"))).first()[0]
        if newest is None:
            return
        now = max(newest, before or newest)
        touched = bought
        if before is not None:
            due = spark.read.schema(f"customer_id bigint, due date, {BATCH} bigint").option("basePath", reminders).parquet(reminders)
            due = due.where(F.col("due").between(before + dt.timedelta(days=1), now) & (F.col(BATCH) < batch_id))
            due = due.select("customer_id", F.array().cast("array<date>").alias("new"))
            touched = bought.unionByName(due).groupBy("customer_id").agg(F.flatten(F.collect_list("new")).alias("new"))
        stored = customers.read(before_batch=batch_id, touched=touched)
        if stored is not None:
            touched = touched.join(stored.select("customer_id", "days"), "customer_id", "left")
        else:
            touched = touched.withColumn("days", F.lit(None).cast("array<date>"))
        days = F.array_sort(F.array_distinct(F.concat(F.coalesce("days", F.array().cast("array<date>")), "new")))
        merged = touched.select("customer_id", days.alias("days"))
        each = F.transform("days", lambda day, i: F.struct(
            day.alias("last_pay_date"), F.date_add(day, horizon_days).alias("lapse_date"), F.get("days", i + 1).alias("return_date")
        ))
        lapsed = lambda x: (x["lapse_date"] <= F.lit(now)) & (x["return_date"].isNull() | (x["return_date"] > x["lapse_date"]))
        customers.write(merged.withColumn("lapses", F.filter(each, lapsed)), batch_id)
        written = spark.read.parquet(f"{customers.path}/{BATCH}={batch_id}")
        waiting = written.select("customer_id", F.date_add(F.array_max("days"), horizon_days).alias("due")).where(F.col("due") > F.lit(now))
        waiting = waiting.withColumn(BATCH, F.lit(batch_id).cast("long")).hint("rebalance", "due")
        waiting.write.mode("overwrite").partitionBy("due", BATCH).option("partitionOverwriteMode", "dynamic").parquet(reminders)
        clock.write(spark.range(1).select(F.lit("latest").alias("name"), F.lit(now).alias("latest")), batch_id)

    _for_each_batch(lines, merge, checkpoint)
    found = customers.read()
    if found is None:
        return spark.createDataFrame([], "customer_id bigint, last_pay_date date, lapse_date date, return_date date")
    return found.select("customer_id", F.inline("lapses"))
