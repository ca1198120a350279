"""Plan shape: pruning and pushdown reach the scan, state is one partial
aggregate, and scans shuffle the events once per level."""

import re

from changelake.operators import envelopes
from changelake.plans import models, state


def formatted(df) -> str:
    mode = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_staging_reads_only_cell_values(spark, sf001):
    text = formatted(models.customers_raw(spark, sf001))
    schema = re.search(r"ReadSchema: (.*)", text).group(1)
    assert "customer_id:struct<value:string>" in schema
    assert "customer_email" not in schema and "deletion_ts" not in schema


def test_current_state_is_one_partial_aggregate(spark, sf001):
    text = formatted(state.current_products(spark, sf001))
    assert "Window" not in text
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) (Hash|Sort|ObjectHash)Aggregate", text, re.M)) == 2


def test_quarantine_pushes_null_filter(spark, sf001):
    df = envelopes.quarantine_bad_messages(spark.read.parquet(f"{sf001}/cdc_messages.parquet"))
    assert "PushedFilters: [IsNotNull(value)]" in formatted(df)


def test_second_level_of_histories_does_not_read_the_log_again(spark, sf001):
    for job in (state.product_price_history, state.customer_history_scd2, state.change_bursts):
        text = formatted(job(spark, sf001))
        assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) <= 2
        assert "landed_" not in text


def test_orders_of_a_hot_product_are_split(spark, sf001):
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
           "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        df = state.dangling_orders(spark, sf001)
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
