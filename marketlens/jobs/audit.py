"""A rebuild that publishes marts only from checked rows, and only if they pass their assertions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.jobs.build import MART_NAMESPACE, publish_mart
from marketlens.jobs.context import Marketplace, PublishedMarts, now_utc
from marketlens.jobs.quality import relations
from marketlens.jobs.refresh import QualityCheckFailed
from marketlens.plans import marts, quality, quarantine
from marketlens.sources import materialize, read_raw, temporary_tables, write_table

QUARANTINE_NAMESPACE = "quarantine"


@temporary_tables()
def audited_refresh(
    spark: SparkSession, root: str, as_of=marts.DEFAULT_AS_OF,
    namespace: str = MART_NAMESPACE, aside: str = QUARANTINE_NAMESPACE,
) -> DataFrame:
    """Set bad raw rows aside, build all marts from the rest, check them, then publish.

    Rows set aside are stored with all their columns and a ``reason``, in one
    table per raw table under ``aside``. The marts are built and asserted
    outside ``namespace``; if an assertion fails, :class:`QualityCheckFailed`
    is raised and the published marts stay as they were. Returns the table,
    record id and reason of every row set aside.
    """
    judged = {
        table: quarantine.judge_rows(read_raw(spark, root, table), table)
        for table in quarantine.NEEDED if table != "shop_orders"}
    accepted = {table: df.where("reason IS NULL").drop("reason") for table, df in judged.items()}
    judged["shop_orders"] = materialize(
        quarantine.judge_orders(read_raw(spark, root, "shop_orders"), accepted["customers"], accepted["order_items"]), "judged-orders")
    accepted["shop_orders"] = judged["shop_orders"].where("reason IS NULL").drop("reason")
    rejected = {table: write_table(df.where("reason IS NOT NULL"), aside, table) for table, df in judged.items()}

    source = Marketplace(spark, root, as_of, reuse_facts=True, replaced=accepted)
    built = {
        table: source.facts if attribute == "facts" else materialize(getattr(source, attribute), table)
        for attribute, table in PublishedMarts.TABLES.items()}
    report = quality.quality_report(relations(source) | built).collect()  # 55 rows
    if not all(row["passed"] for row in report):
        raise QualityCheckFailed(report)
    loaded_at = now_utc()
    for table, df in built.items():
        publish_mart(df, table, namespace, loaded_at)
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(table).alias("table_name"), F.col("customer_id" if table == "customers" else "order_id").alias("record_id"), "reason")
        for table, df in rejected.items()])
