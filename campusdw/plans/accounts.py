"""Accounts that probably belong to one person, found by the contacts they share."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusdw.operators.components import smallest_connected
from campusdw.sources.tables import RawTables

#: A phone number is told by its last digits, so that a country code before them doesn't matter.
PHONE_DIGITS = 11


def contacts(members: DataFrame) -> DataFrame:
    """``account`` (uid and dn) with each ``kind`` and ``value`` of contact it was ever logged with."""
    digits = F.regexp_replace("phone", "[^0-9]", "")
    forms = {
        "phone": F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS))),
        "email": F.translate(F.btrim("email"), ascii_uppercase, ascii_lowercase),
        "qq": F.btrim("qq"),
    }
    entries = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in forms.items()])
    return (members.select(F.struct("uid", "dn").alias("account"), F.explode(entries).alias("contact"))
            .select("account", "contact.*").where("value != ''").distinct())


def linked_groups(members: DataFrame) -> DataFrame:
    """Accounts in groups of two or more that share contacts, directly or through other accounts.

    Works on members as logged: masked contacts no longer tell people apart.  All accounts with a contact are
    linked to the smallest of them, not to each other, so a contact that very many share adds one link for each.
    """
    found = contacts(members)
    first = found.groupBy("kind", "value").agg(F.min("account").alias("to"))
    links = found.join(first, ["kind", "value"]).select(F.col("account").alias("node"), "to")
    groups = smallest_connected(links)
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("accounts"))
    return groups.join(sizes, "root").select(
        "node.uid", "node.dn", F.col("root.uid").alias("group_uid"), F.col("root.dn").alias("group_dn"), "accounts")


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of accounts that share a phone, email or qq, over the members of all days."""
    return linked_groups(RawTables(spark, root).members)
