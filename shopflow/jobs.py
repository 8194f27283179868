"""Ready-to-run jobs over a folder of the shop's Parquet tables.

Each job takes a session and the folder holding the tables
(``purchases``, ``topic_messages``, ``payment_lines``, ``privacy_records``,
``export_rows``, ``landing_lines``), runs one operator or pipeline with the
shop's standard settings, and returns a DataFrame.  Jobs with a sink write
under the session's shared checkpoint folder and return what they wrote,
read back.  Streaming jobs replay the table as a stream until it is drained.

The noise jobs draw from a fresh secret seed on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import schemas
from shopflow.functions.times import event_time
from shopflow.operators import anonymity, bloom, fraud, history, linkage, noise, refunds, reports, similarity
from shopflow.plans import releases, similarity_report, unified
from shopflow.session import work_path
from shopflow.sources.csv import read_csv_typed, type_export_rows, write_csv
from shopflow.sources.jsonl import parse_payment_lines
from shopflow.sources.messages import TRANSACTIONS_TOPIC, decode_transactions, lateness_by_partition, replay_archive
from shopflow.sources.parquet import write_parquet
from shopflow.storage import stored
from shopflow.streaming import aggregates, duplicates, ingest, micro_batches, velocity
from shopflow.streaming.sinks import read_batch_folders

# The shop's standard release settings, in the shape of a privacy policy file.
RELEASE_SETTINGS = {
    "k_anonymity": {"k": 10, "quasi_identifiers": ["location", "payment_method"]},
    "l_diversity": {"l": 2, "sensitive_attribute": "is_fraud"},
    "differential_privacy": {"epsilon": 1.0, "numeric_columns": ["amount"]},
}
POLICY = releases.PrivacyPolicy.from_mapping(RELEASE_SETTINGS)
QUASI_IDENTIFIERS = POLICY.quasi_identifiers
K = POLICY.k
L = POLICY.l
SENSITIVE = POLICY.sensitive_attribute
EPSILON = POLICY.epsilon
# None: every run draws its noise from a fresh secret seed.
SEED: int | None = None


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the shop's tables from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _stream_source(data_dir: str, name: str) -> str:
    """A table's path for a stream: a pattern, since a plain path could not be a single file as well as a folder."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def _stream_table(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.readStream.schema(schema).parquet(_stream_source(data_dir, name))


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- reports

def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount per category over all purchases."""
    return reports.sales_by_category(table(spark, data_dir, "purchases"))


def repeated_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids on more than one purchase row, with row and distinct-row counts."""
    return reports.repeated_transaction_ids(table(spark, data_dir, "purchases"))


def typed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard export with its declared types."""
    return type_export_rows(table(spark, data_dir, "export_rows"))


def status_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows per status, customer, location, payment method, product and year."""
    return reports.status_counts_by_year(typed_export(spark, data_dir))


def payment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and exact amount total per payment method, customer, location and transaction."""
    return reports.payment_breakdown(typed_export(spark, data_dir))


def payment_measures_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment view in long form, one row per group and measure, in nested dimension order."""
    return reports.payment_measures_long(typed_export(spark, data_dir))


def transaction_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and amount total nested by extra_6, payment, customer, location, product and transaction."""
    return reports.transaction_detail(typed_export(spark, data_dir))


def single_value_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: the amount when all of its amounts agree, else a marker that there are many."""
    return reports.single_value_amount(typed_export(spark, data_dir))


def fraud_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of fraud of every exported transaction; saves the model and prints its quality on unseen rows."""
    scores, model, area = fraud.cross_scores(typed_export(spark, data_dir))
    if not isinstance(model, float):
        path = work_path(spark, "fraud-model")
        model.write().overwrite().save(path)
        print(f"area under the ROC curve on unseen rows: {area:.4f}; model saved in {path}")
    return scores


def purchase_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the same user bought before each purchase."""
    purchases = table(spark, data_dir, "purchases")
    return history.purchase_history(purchases.withColumn("event_time", event_time(F.col("timestamp"))))


def refund_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunded transactions with what was paid and refunded; marks those refunded beyond what was paid."""
    messages = table(spark, data_dir, "topic_messages").where(F.col("topic") == "refunds")
    return refunds.audit_refunds(refunds.decode_refunds(messages), table(spark, data_dir, "purchases"))


def unified_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions of the batch file, the stream and the landing files as one table, stored by day."""
    messages = table(spark, data_dir, "topic_messages").where(F.col("topic") == TRANSACTIONS_TOPIC)
    landing = unified.landing_transactions(table(spark, data_dir, "landing_lines"))
    merged, unusable = unified.merge_sources(table(spark, data_dir, "purchases"), decode_transactions(messages), landing)
    return unified.write_unified(spark, merged, unusable, work_path(spark, "unified")).transactions


# ---------------------------------------------------------------- sinks

def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a Parquet folder with all purchases and read it back."""
    path = work_path(spark, "parquet_sink")
    write_parquet(table(spark, data_dir, "purchases"), path)
    return spark.read.parquet(path)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a CSV folder with all privacy records and read it back with the input's schema."""
    records = table(spark, data_dir, "privacy_records")
    path = work_path(spark, "csv_sink")
    write_csv(records, path)
    return read_csv_typed(spark, path, records.schema)


# ---------------------------------------------------------------- messages

def stream_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of every topic decoded into six transaction columns."""
    return decode_transactions(table(spark, data_dir, "topic_messages"))


def _messages_stream(spark: SparkSession, data_dir: str, topic: str | None = TRANSACTIONS_TOPIC) -> DataFrame:
    return replay_archive(spark, _stream_source(data_dir, "topic_messages"), topic=topic)


def message_lateness_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far event time trails broker time, per topic partition."""
    return lateness_by_partition(table(spark, data_dir, "topic_messages"))


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages of the transactions topic, captured by a stream and read back."""
    path, ckpt = work_path(spark, "stream_source"), work_path(spark, "stream_source-ckpt")
    _drain(ingest.start_raw_capture(_messages_stream(spark, data_dir), path, ckpt, trigger_once=True))
    return spark.read.schema(schemas.MESSAGE).parquet(path)


def stream_ingest_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded transactions of the transactions topic, appended to Parquet by a stream."""
    path, ckpt = work_path(spark, "stream_ingest"), work_path(spark, "stream_ingest-ckpt")
    _drain(ingest.start_ingest(_messages_stream(spark, data_dir), path, ckpt, trigger_once=True))
    return spark.read.schema(schemas.TRANSACTION).parquet(path)


def stream_decode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and partition: messages, undecodable ones and ones without a usable amount."""
    path, ckpt = work_path(spark, "decode_audit"), work_path(spark, "decode_audit-ckpt")
    _drain(aggregates.start_decode_audit(_messages_stream(spark, data_dir, None), path, ckpt, trigger_once=True))
    return aggregates.read_decode_audit(spark, path)


def stream_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sales totals per category over the decoded transactions stream."""
    path, ckpt = work_path(spark, "stream_sales"), work_path(spark, "stream_sales-ckpt")
    _drain(aggregates.start_running_sales(_messages_stream(spark, data_dir), path, ckpt, trigger_once=True))
    return aggregates.read_running_sales(spark, path)


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with at least three purchases within an hour, kept up to date by a stream."""
    path, ckpt = work_path(spark, "velocity"), work_path(spark, "velocity-ckpt")
    _drain(velocity.start_velocity_alerts(_messages_stream(spark, data_dir), path, ckpt, trigger_once=True))
    return velocity.read_velocity_alerts(spark, path)


# ---------------------------------------------------------------- bloom filters

def _purchase_filter(spark: SparkSession, data_dir: str) -> tuple[DataFrame, bloom.BlockSpec]:
    ids = table(spark, data_dir, "purchases").select("transaction_id").where(F.col("transaction_id").isNotNull())
    capacity = ids.agg(F.count_distinct("transaction_id")).first()[0]
    spec = bloom.BlockSpec.for_capacity(capacity, bloom.DEFAULT_ERROR_RATE)
    path = work_path(spark, "purchase_filter")
    bloom.bloom_build(ids, "transaction_id", spec).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), spec


def bloom_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Bloom filter over the purchase ids, as ``(block, bits)``."""
    blocks, _ = _purchase_filter(spark, data_dir)
    return blocks


def bloom_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transactions message's id tested against the filter of purchase ids."""
    blocks, spec = _purchase_filter(spark, data_dir)
    messages = table(spark, data_dir, "topic_messages").where(F.col("topic") == TRANSACTIONS_TOPIC)
    return micro_batches.probe_messages(messages, blocks, spec)


def bloom_error_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filter's false-positive rate on message ids against exact membership in purchases."""
    probed = bloom_probe(spark, data_dir)
    return bloom.error_audit(probed, table(spark, data_dir, "purchases"), "transaction_id")


def bloom_duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment lines whose id a sequential Bloom filter reports as possibly seen on an earlier line."""
    rows, _ = parse_payment_lines(table(spark, data_dir, "payment_lines"))
    keyed = stored(rows.select("line_no", "transaction_id"), "line-ids")
    return bloom.duplicate_flags(keyed, "transaction_id", "line_no")


def stream_bloom_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase-id probe applied to every micro-batch of the transactions stream."""
    blocks, spec = _purchase_filter(spark, data_dir)
    path, ckpt = work_path(spark, "stream_probe"), work_path(spark, "stream_probe-ckpt")
    _drain(micro_batches.start_bloom_probe(_messages_stream(spark, data_dir), blocks, spec, path, ckpt,
                                           trigger_once=True))
    schema = "partition int, offset bigint, transaction_id string, possibly_present boolean"
    return read_batch_folders(spark, path, schema)


def stream_duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages whose id was possibly seen earlier in the stream; the filter is kept in state."""
    messages = table(spark, data_dir, "topic_messages").where(F.col("topic") == TRANSACTIONS_TOPIC)
    expected = decode_transactions(messages).where("transaction_id IS NOT NULL").count()
    path, ckpt = work_path(spark, "stream_dups"), work_path(spark, "stream_dups-ckpt")
    _drain(duplicates.start_duplicate_flags(_messages_stream(spark, data_dir), path, ckpt, max(expected, 1), trigger_once=True))
    return duplicates.read_flags(spark, path)


# ---------------------------------------------------------------- similarity

def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = parse_payment_lines(table(spark, data_dir, "payment_lines"))
    return rows


def jsonl_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment lines parsed with the fixed schema; malformed lines are set aside as Parquet."""
    rows, rejects = parse_payment_lines(table(spark, data_dir, "payment_lines"))
    write_parquet(rejects, work_path(spark, "payment_rejects"))
    return rows


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable payment as [amount, payment code, location code]."""
    return similarity.feature_vector(_payments(spark, data_dir))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment features standardised by their mean and population deviation."""
    return similarity.standard_scale(similarity.feature_vector(_payments(spark, data_dir)))


def knn_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment's five nearest payments (itself first) by scaled Euclidean distance."""
    return similarity.knn_self_join(similarity.feature_vector(_payments(spark, data_dir)))


def similar_transaction_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments linked by near neighbours, each in one cluster."""
    return similarity.similar_clusters(similarity.feature_vector(_payments(spark, data_dir)))


def _report(spark: SparkSession, data_dir: str, show: bool = False):
    return similarity_report.similar_transactions_report(
        spark, table(spark, data_dir, "payment_lines"),
        work_path(spark, "similar_groups"), work_path(spark, "similar_rejects"), show=show,
    )


def similar_transactions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar payments, written as JSON Lines; prints the summary and the first three groups."""
    return _report(spark, data_dir, show=True).groups


def similarity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions searched and groups found by the similarity report."""
    return _report(spark, data_dir).summary


def similar_groups_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three groups of the similarity report, in input order."""
    return _report(spark, data_dir).head


def json_groups_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups of the similarity report, as read back from the JSON Lines it wrote."""
    return _report(spark, data_dir).groups


def stream_similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The similarity search run per micro-batch of streamed payment lines."""
    lines = _stream_table(spark, data_dir, "payment_lines", "line_no bigint, line string")
    path, ckpt = work_path(spark, "stream_similar"), work_path(spark, "stream_similar-ckpt")
    _drain(micro_batches.start_similar_groups(lines, path, ckpt, trigger_once=True))
    schema = "transaction_id string, similar_transactions array<string>, features array<double>, distances array<double>"
    return read_batch_folders(spark, path, schema)


# ---------------------------------------------------------------- privacy

def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "privacy_records")


def k_anonymity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Privacy records of (location, payment method) classes with at least k rows."""
    return anonymity.k_anonymity_filter(_records(spark, data_dir), K, QUASI_IDENTIFIERS)


def l_diversity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Privacy records of classes with at least l distinct fraud labels."""
    return anonymity.l_diversity_filter(_records(spark, data_dir), L, SENSITIVE, QUASI_IDENTIFIERS)


def equivalence_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, distinct labels and amounts, and the k and l checks of every class."""
    return anonymity.equivalence_class_profile(_records(spark, data_dir), QUASI_IDENTIFIERS, K, L, SENSITIVE, "amount")


def mask_small_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Privacy records with the identifiers of small classes masked."""
    return anonymity.mask_small_classes(_records(spark, data_dir), QUASI_IDENTIFIERS, K)


def range_small_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Privacy records with small classes masked (location) or turned into ranges (customer)."""
    return anonymity.range_small_classes(_records(spark, data_dir), ("location", "customer_id"), K)


def mask_then_suppress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask small classes, then drop rows whose masked class is still too small."""
    return anonymity.mask_then_suppress(_records(spark, data_dir), QUASI_IDENTIFIERS, K)


def generalize_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's location, payment method and customer coarsened row by row."""
    return anonymity.generalize_identifiers(_records(spark, data_dir), ("location", "payment_method", "customer_id"))


def noise_low_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laplace noise on the amounts of classes with too few distinct amounts."""
    return noise.noise_low_diversity(_records(spark, data_dir), QUASI_IDENTIFIERS, ["amount"], L, EPSILON, SEED)


def perturb_sensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded Laplace noise on amounts and a one-in-ten flip of fraud labels."""
    return noise.perturb_sensitive(_records(spark, data_dir), ["amount", "is_fraud"], EPSILON, SEED)


def laplace_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded Laplace noise on the listed numeric fields; text fields are skipped."""
    return noise.laplace_rounded(_records(spark, data_dir), ["amount", "location"], EPSILON, SEED)


def randomized_response_bool(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud label as a boolean, negated per record with probability 1 / (1 + e^epsilon)."""
    records = _records(spark, data_dir).withColumn("is_fraud", F.col("is_fraud") == 1)
    return noise.randomized_response_bool(records, "is_fraud", EPSILON, SEED)


def laplace_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded Laplace noise on amount and fraud label."""
    return noise.laplace_fixed(_records(spark, data_dir), ["amount", "is_fraud"], EPSILON, SEED)


def laplace_range_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laplace noise scaled by each listed column's own range; absent columns are skipped."""
    return noise.laplace_range_scaled(_records(spark, data_dir), ["amount", "discount"], EPSILON, SEED)


def randomized_response_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment methods of randomly picked records replaced by one shared value."""
    return noise.randomized_response_category(_records(spark, data_dir), "payment_method", EPSILON, SEED)


def privatize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noise for numeric sensitive columns, shared-value randomized response for text ones."""
    return noise.privatize_columns(_records(spark, data_dir), ["amount", "is_fraud", "payment_method"], EPSILON, SEED)


def privacy_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the input and after each release stage."""
    return releases.stage_counts(_records(spark, data_dir), POLICY)


def _release_to_csv(spark: SparkSession, records: DataFrame, released: DataFrame, policy: releases.PrivacyPolicy,
                    name: str, preview: bool) -> DataFrame:
    """Write the release as CSV, print its stage counts (and a preview), and return it read back."""
    path = work_path(spark, name)
    write_csv(released, path)
    written = read_csv_typed(spark, path, released.schema)
    releases.stage_counts(records, policy).orderBy("stage_order").show(truncate=False)
    if preview:
        stages = {
            "input": records,
            "k_anonymity": anonymity.k_anonymity_filter(records, policy.k, list(policy.quasi_identifiers)),
            "l_diversity": releases.suppress(records, policy),
            "released": written,
        }
        for stage, rows in stages.items():
            print(f"{stage}:")
            rows.show(5, truncate=False)
    return written


def release_suppress_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppress small and low-diversity classes, add range-scaled noise, and write the release as CSV."""
    policy = releases.PrivacyPolicy.from_mapping(RELEASE_SETTINGS)
    records = _records(spark, data_dir)
    released = releases.release_suppress_range(records, policy, SEED)
    return _release_to_csv(spark, records, released, policy, "release_range", preview=False)


def release_suppress_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppress small and low-diversity classes, add fixed-scale noise, and write the release as CSV."""
    policy = releases.PrivacyPolicy.from_mapping(RELEASE_SETTINGS)
    records = _records(spark, data_dir)
    released = releases.release_suppress_fixed(records, policy, SEED)
    return _release_to_csv(spark, records, released, policy, "release_fixed", preview=True)


def release_linkage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """An attacker's guess of the source of each released row; prints the share of right guesses."""
    records = _records(spark, data_dir)
    released = stored(releases.release_suppress_fixed(records, POLICY, SEED), "attacked-release")
    guessed = linkage.link_by_amount(released, records, QUASI_IDENTIFIERS, "amount", "transaction_id")
    linked = stored(guessed.select("transaction_id", *QUASI_IDENTIFIERS, F.col("amount").alias("released_amount"), F.col("candidate").alias("candidate_id"),
                                   F.col("candidate").eqNullSafe(F.col("transaction_id")).alias("linked")), "linked-release")
    linked.agg(F.count(F.lit(1)).alias("released"), F.avg(F.col("linked").cast("int")).alias("linked_share")).show()
    return linked


def release_generalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask small classes, noise low-diversity classes, then noise every sensitive column."""
    return releases.release_generalize(_records(spark, data_dir), QUASI_IDENTIFIERS, ["amount", "is_fraud"],
                                       K, L, EPSILON, SEED)


def release_rowwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release each record alone: generalise, perturb, then add rounded noise."""
    return releases.release_rowwise(_records(spark, data_dir), ("location", "payment_method", "customer_id"),
                                    ["amount", "is_fraud"], EPSILON, SEED)


def stream_rowwise_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row-by-row release applied to privacy records arriving as a stream."""
    records = _stream_table(spark, data_dir, "privacy_records", schemas.PRIVACY)
    path, ckpt = work_path(spark, "stream_release"), work_path(spark, "stream_release-ckpt")
    _drain(micro_batches.start_rowwise_release(records, path, ckpt, ("location", "payment_method", "customer_id"),
                                               ["amount", "is_fraud"], EPSILON, SEED, trigger_once=True))
    return spark.read.parquet(path)
