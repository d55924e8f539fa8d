"""Jobs for the links in verification and password-reset mails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest, tokens
from ..sources.changes import ChangedTable
from .common import output_folder, tables, write_and_reload, write_parquet

DEFAULT_HOST = "conf.example.org"


def check_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Whether each attempt to use a link was valid, expired, wrong or without a stored token."""
    t = tables(spark, base)
    return tokens.check_tokens(t.requests, t.tokens).select("seq", "userid", "type", "status")


def issue_tokens(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the next tokens table, with new tokens for registrations and forgotten passwords."""
    t = tables(spark, base)
    _, _, added = ingest.register_users(t.users, ingest.registrations(t.requests))
    calls = tokens.token_calls(t.requests, t.users, added)
    folder = output_folder(spark, "issue_tokens", out_dir)
    return write_and_reload(spark, tokens.issue_tokens(t.tokens, calls), f"{folder}/tokens")


def redeem_tokens(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the accounts that verifications and password changes alter, and the rejects; return all accounts."""
    t = tables(spark, base)
    folder = output_folder(spark, "redeem_tokens", out_dir)
    attempts = tokens.check_tokens(t.requests, t.tokens).persist()
    following, rejects = tokens.redeem_tokens(t.users, attempts)
    write_parquet(rejects, f"{folder}/rejects")
    # A password change also alters accounts that no attempt names but that share its e-mail address.
    touched = (attempts.filter("status = 'valid'").select(F.col("userid").alias("_id"))
               .union(following.filter("password_changed").select("userid")))
    table = ChangedTable(t.users.withColumn("password_changed", F.lit(False)), "userid", f"{folder}/users_changes")
    table.change(following.join(touched, F.col("userid").eqNullSafe(F.col("_id")), "left_semi"))
    attempts.unpersist()
    return table.read()


def message_outbox(spark: SparkSession, base: str, host: str = DEFAULT_HOST) -> DataFrame:
    """The mails that belong to the stored tokens."""
    t = tables(spark, base)
    return tokens.message_outbox(t.tokens, t.users, host)
