"""Releasing payments to outsiders: keyed tokens for identifiers, and personal traits only where many people share them."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAITS = ["province", "gender", "birth_decade"]
BLOCK = 64


def token(column: str, secret: str) -> Column:
    """HMAC-SHA256 of a text column under a secret, in hexadecimal; null stays null.  The column's name is hashed too, so equal
    text in two columns has two tokens."""
    if not secret:
        raise ValueError("tokens need a secret")
    key = hashlib.sha256(secret.encode()).digest() if len(secret.encode()) > BLOCK else secret.encode()
    key = key.ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.concat(inner, F.lit(bytearray(f"{column}\0".encode())), F.col(column).cast("binary"))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(message, 256))), 256)


def shareable_payments(clean_payments: DataFrame, clean_registry: DataFrame, secret: str, least: int = 10) -> DataFrame:
    """Every payment row without personal data, in a form in which the payment rules still find the same rows.

    Whoever knows the secret can link releases made with it.  It stands in Spark's query plans, so runs belong on a cluster whose
    logs are as well kept as the data.  A payee's province, gender and decade of birth are left out where fewer than `least`
    registered payees share all three.
    """
    decade = (F.floor(F.year("_r.date_of_birth_clean") / 10) * 10).cast("int")
    people = clean_registry.where(F.col("beneficiary_id").isNotNull()).groupBy("beneficiary_id").agg(
        F.min(F.struct("row_id", "province", "gender_clean", "date_of_birth_clean")).alias("_r")).select(
        "beneficiary_id", F.struct(F.col("_r.province").alias("province"), F.col("_r.gender_clean").alias("gender"), decade.alias("birth_decade")).alias("traits"))
    payees = people.join(clean_payments.select("beneficiary_id").distinct(), "beneficiary_id", "left_semi")
    common = payees.groupBy("traits").agg(F.count("*").alias("_n")).where(F.col("_n") >= least).select(F.col("traits").alias("_common"))
    shown = payees.join(common, F.col("traits").eqNullSafe(F.col("_common"))).select("beneficiary_id", "traits")
    return clean_payments.join(shown, "beneficiary_id", "left").select(
        "row_id", token("disbursement_id", secret).alias("payment_token"), token("beneficiary_id", secret).alias("payee_token"),
        token("bank_account_number", secret).alias("account_token"), "disbursement_cycle", "status_clean", "amount_pkr_clean",
        "orphaned_beneficiary_flag", *[F.col(f"traits.{t}").alias(t) for t in TRAITS])
