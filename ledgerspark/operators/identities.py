"""One customer behind several spellings: payer names and e-mails joined through their payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.common import TOTAL, UNKNOWN_CUSTOMER
from ..session import staged
from .components import connected_components


def _key(text: Column) -> Column:
    """A comparable key, or NULL for a text that names nobody."""
    key = F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))
    return F.when(~key.isin("", UNKNOWN_CUSTOMER.lower()), key)


def identity_keys(tx: DataFrame) -> DataFrame:
    """Map each name and e-mail of the payments to its customer: (key, customer_key).

    Keys ignore case and extra white space. Two keys belong together when a payment has both,
    directly or through a chain of payments; the smallest of them names the customer. The
    graph has a link per distinct pair of name and e-mail, not per payment.
    """
    pairs = tx.select(_key(F.col("customer_name")).alias("a"), _key(F.col("customer_email")).alias("b")).distinct()
    pairs = staged(pairs, "identity-pairs")
    groups = connected_components(pairs.where("a is not null and b is not null"))
    keys = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).where("key is not null").distinct()
    return keys.join(groups.withColumnRenamed("node", "key"), "key", "left") \
        .select("key", F.coalesce("component", "key").alias("customer_key"))


def customer_identities(tx: DataFrame, keys: DataFrame) -> DataFrame:
    """Every customer of ``identity_keys`` with all keys, the usual spelling, payments and total.

    ``display_name`` is the stored name on most payments, ties to the smallest. Payments
    with neither a name nor an e-mail are left out.
    """
    key = F.coalesce(_key(F.col("customer_name")), _key(F.col("customer_email")))
    # A row per stored spelling, so a hot customer meets the join as a few rows.
    spellings = tx.select("customer_name", _key(F.col("customer_name")).isNotNull().alias("named"), key.alias("key"), "amount") \
        .where("key is not null").groupBy("customer_name", "named", "key") \
        .agg(F.count("*").alias("payments"), F.sum("amount").cast(TOTAL).alias("total"))
    per_name = spellings.join(keys, "key").groupBy("customer_key", "customer_name", "named") \
        .agg(F.sum("payments").alias("payments"), F.sum("total").cast(TOTAL).alias("total"))
    usual = F.min(F.when(F.col("named"), F.struct(-F.col("payments"), "customer_name")))
    found = per_name.groupBy("customer_key").agg(
        usual["customer_name"].alias("display_name"), F.sum("payments").alias("payments"), F.sum("total").cast(TOTAL).alias("total"))
    every = keys.groupBy("customer_key").agg(F.array_sort(F.collect_list("key")).alias("keys"))
    return every.join(found, "customer_key").select("customer_key", "keys", "display_name", "payments", "total")
