"""Erase customers' personal data from every stored table that carries it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.feeds import CUSTOMERS
from ledgerflow.operators import conform, history
from ledgerflow.sources.bronze import payload
from ledgerflow.sources.ingest import bronze_table
from ledgerflow.sources.tables import Warehouse

PERSONAL = ("full_name", "email")


def without_personal_data(bronze: DataFrame, customers: Sequence[str]) -> DataFrame:
    """Bronze rows in which the given customers have no name, no address and a payload without them."""
    erased = F.col("customer_id").isin(list(customers))
    blank = bronze.withColumns({name: F.when(~F.coalesce(erased, F.lit(False)), F.col(name)) for name in PERSONAL})
    return blank.withColumn("raw_payload", F.when(erased, payload(CUSTOMERS.fields)).otherwise(F.col("raw_payload")))


def erase_customers(wh: Warehouse, customers: Sequence[str]) -> list[str]:
    """Erase the customers from the bronze history and rebuild the tables made from it.

    Only the runs that landed personal data of these customers are written
    again, each under its own name, so later loads go on as before, and erasing
    again changes nothing.  Superseded files are deleted if this process wrote
    them.  The folders of earlier processes are returned: their owner must
    delete them before the erasure is complete.
    """
    table = bronze_table(CUSTOMERS)
    left = F.col("customer_id").isin(list(customers)) & (F.col("full_name").isNotNull() | F.col("email").isNotNull())
    run = F.regexp_extract("_metadata.file_path", r"/run=([^/]*)\.\d+/", 1)
    for row in wh.read("bronze", table).where(left).select(run.alias("run")).distinct().collect():
        wh.rewrite_run("bronze", table, row.run, lambda rows: without_personal_data(rows, customers))
    bronze = wh.read("bronze", table)
    derived = {("silver", "silver_customers"): conform.conform_customers, ("gold", "gold_customer_history"): history.customer_history}
    for (layer, name), build in derived.items():
        if wh.exists(layer, name):
            wh.replace(build(bronze), layer, name)
    return [folder for layer, name in (("bronze", table), *derived) if wh.exists(layer, name) for folder in wh.drop_superseded(layer, name)]
