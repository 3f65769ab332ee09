"""Which instalments the premium receipts of a policy have paid, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifemart import config
from lifemart.functions.dates import as_date
from lifemart.functions.rules import in_codes
from lifemart.sources.ingest import distinct_payments


def instalments(current: DataFrame, plans: DataFrame, start, as_of) -> DataFrame:
    """Instalments (policy_id, due_on, due_amount) that fall due from ``start`` to ``as_of``."""
    a, first = as_date(as_of), as_date(start)
    single = plans.where("single_premium").select("plan_id").distinct()
    paying = current.where(
        in_codes(F.col("status"), config.PREMIUM_PAYING) & F.col("pay_mode").isin(1, 3, 6, 12) & (F.col("modal_premium") > 0)
    ).join(single, "plan_id", "left_anti")
    # Each date counts from the first one, so that the 31st does not slip to the 28th for good.
    past = F.greatest(F.floor(F.months_between(first, "effective_on") / F.col("pay_mode")) - 1, F.lit(0))
    last = F.floor(F.months_between(a, "effective_on") / F.col("pay_mode")) + 1
    turns = F.explode(F.sequence(past, F.greatest(last, past))).alias("turn")
    due = paying.select("policy_id", "effective_on", "pay_mode", "expiry_on", F.col("modal_premium").alias("due_amount"), turns)
    due = due.withColumn("due_on", F.add_months("effective_on", (F.col("turn") * F.col("pay_mode")).cast("int")))
    return due.where(F.col("due_on").between(first, a) & (F.col("due_on") < F.col("expiry_on"))).select("policy_id", "due_on", "due_amount")


def instalment_settlement(current: DataFrame, plans: DataFrame, payments: DataFrame, as_of, start=config.SETTLEMENT_START) -> DataFrame:
    """Per instalment: the part that receipts have paid, oldest instalment first, and the day it was settled for good.

    A day settles an instalment if from then on the policy's receipts, less reversals,
    always cover it and all before it. These days and the instalments are put in one
    line per policy by amount, so no instalment is paired with every receipt.
    """
    a = as_date(as_of)
    by_due = Window.partitionBy("policy_id").orderBy("due_on")
    due = instalments(current, plans, start, as_of).withColumn("amount", F.sum("due_amount").over(by_due))
    received = payments.where(F.col("paid_on").between(as_date(start), a) & (F.col("loaded_on") <= a))
    days = distinct_payments(received).groupBy("policy_id", "paid_on").agg(F.sum("amount").alias("paid"))
    by_day = Window.partitionBy("policy_id").orderBy("paid_on")
    days = days.withColumn("held", F.sum("paid").over(by_day))
    onwards = by_day.rowsBetween(0, Window.unboundedFollowing)
    # The least that is held from a day on never falls; the last day has the balance.
    days = days.withColumn("amount", F.min("held").over(onwards)).select("policy_id", "paid_on", "amount", "held")
    line = due.unionByName(days, allowMissingColumns=True)
    from_top = Window.partitionBy("policy_id").orderBy(F.desc("amount"), F.col("due_on").isNotNull())
    settled = F.min("paid_on").over(from_top.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    balance = F.max_by("held", "paid_on").over(Window.partitionBy("policy_id"))
    line = line.withColumns({"settled_on": settled, "balance": F.coalesce(balance, F.lit(0))}).where(F.col("due_on").isNotNull())
    rest = F.col("balance") - (F.col("amount") - F.col("due_amount"))
    return line.select(
        "policy_id",
        "due_on",
        "due_amount",
        F.greatest(F.least(rest, "due_amount"), F.lit(0)).cast("decimal(38,2)").alias("paid_amount"),
        "settled_on",
        F.datediff("settled_on", "due_on").alias("days_late"),
    )
