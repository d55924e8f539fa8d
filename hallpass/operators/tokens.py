"""E-mail links for address verification and password resets: issue, check and redeem.

A link carries a random value that is stored as a token with an end. Nothing is sent here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import body as B
from ..functions.ids import max_id, number_rows, seq_bucket
from .ingest import password_hash
from .validation import request_reason

VERIFY_ROUTE = "/api/auth/verify/:userID/:euuid"
FORGOT_ROUTE = "/api/auth/forgot-pass"
VERIFY, PASSWORD = "verify", "password"
LIFETIME_MINUTES = {VERIFY: 24 * 60, PASSWORD: 10}


def stored_tokens(tokens: DataFrame) -> DataFrame:
    """One token per user and type, the one stored last. A missing type is a type of its own."""
    newest = F.max_by(F.struct("emailid", "euuid", "expiration"), "emailid").alias("t")
    return tokens.groupBy("userid", "type").agg(newest).select("t.emailid", "userid", "t.euuid", "t.expiration", "type")


def check_tokens(requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """Every well-formed attempt to use a link, with status valid, expired, mismatch or missing.

    Keeps the attempt's ts, email and new_password for ``redeem_tokens``.
    """
    v = B.parsed()
    asks = B.with_body(requests.filter(F.col("route").isin(VERIFY_ROUTE, FORGOT_ROUTE)).dropDuplicates(["seq"]))
    is_verify = F.col("route") == VERIFY_ROUTE
    attempts = asks.filter(request_reason().isNull()).select(
        "seq", "ts", F.when(is_verify, B.whole_number(v, "userID")).otherwise(B.whole_number(v, "user_id")).alias("userid"),
        F.when(is_verify, F.lit(VERIFY)).otherwise(F.lit(PASSWORD)).alias("type"),
        B.string(v, "euuid").alias("given"), B.string(v, "email").alias("email"), B.string(v, "new_password").alias("new_password"))
    status = (F.when(F.col("emailid").isNull(), F.lit("missing"))
              .when(~F.col("given").eqNullSafe(F.col("euuid")), F.lit("mismatch"))
              .when(F.col("ts") < F.col("expiration"), F.lit("valid")).otherwise(F.lit("expired")))
    return (attempts.join(stored_tokens(tokens), ["userid", "type"], "left")
            .select("seq", "ts", "userid", "type", "email", "new_password", status.alias("status")))


def token_calls(requests: DataFrame, users: DataFrame, added: DataFrame) -> DataFrame:
    """The last call for a token per user and type.

    Each account in ``added`` (userid, seq, ts) needs its address verified; a request that only
    names an e-mail address asks for a password reset.
    """
    v = B.parsed()
    asks = B.with_body(requests.filter(F.col("route") == FORGOT_ROUTE).dropDuplicates(["seq"]))
    asks = asks.filter(B.is_object(v) & ~B.present(v, "user_id") & ~B.present(v, "euuid")).select(
        "seq", "ts", B.string(v, "email").alias("email"))
    holders = users.filter(F.col("email").isNotNull()).groupBy("email").agg(F.min("userid").alias("userid"))
    calls = (asks.join(holders, "email").select("userid", F.lit(PASSWORD).alias("type"), "ts", "seq")
             .unionByName(added.select("userid", F.lit(VERIFY).alias("type"), "ts", "seq")))
    return calls.groupBy("userid", "type").agg(F.max(F.struct("ts", "seq")).alias("c")).select("userid", "type", "c.*")


def issue_tokens(tokens: DataFrame, calls: DataFrame) -> DataFrame:
    """The next tokens table: called-for tokens get a new value and end, others stay."""
    minutes = F.create_map(*(F.lit(x) for pair in LIFETIME_MINUTES.items() for x in pair))[F.col("type")]
    end = F.col("ts") + F.make_dt_interval(F.lit(0), F.lit(0), minutes)
    fresh = F.regexp_replace(F.expr("uuid()"), "-", "")
    stored, called = stored_tokens(tokens), F.col("seq").isNotNull()
    kept = stored.join(calls, ["userid", "type"], "left").select(
        "emailid", "userid", F.when(called, fresh).otherwise(F.col("euuid")).alias("euuid"),
        F.when(called, end).otherwise(F.col("expiration")).alias("expiration"), "type", called.alias("issued"))
    new = number_rows(calls.join(stored, ["userid", "type"], "left_anti"), ["seq"], seq_bucket("seq"), "emailid",
                      max_id(tokens, "emailid"))
    return kept.unionByName(new.select("emailid", "userid", fresh.alias("euuid"), end.alias("expiration"), "type",
                                       F.lit(True).alias("issued")))


def redeem_tokens(users: DataFrame, attempts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The next users table and the attempts that change nothing, with seq and reason.

    The first verification marks its account; one of an account that is already marked changes nothing. A password change counts for all accounts that share the
    e-mail address; the last one wins.
    """
    accounts = users.select("userid", F.col("email").alias("held"), F.lit(True).alias("_known"),
                            F.coalesce("verifiedemail", F.lit(False)).alias("_marked")).dropDuplicates(["userid"])
    judged = attempts.join(accounts, "userid", "left")
    is_change = F.col("type") == PASSWORD
    reason = (F.when(F.col("status") != "valid", F.col("status"))
              .when(F.col("_known").isNull(), F.lit("no_account"))
              .when(~is_change & F.col("_marked"), F.lit("already_verified"))
              .when(is_change & F.col("new_password").isNull(), F.lit("no_password"))
              .when(is_change & ~F.coalesce(F.col("email") == F.col("held"), F.lit(False)), F.lit("wrong_email")))
    judged = judged.withColumn("reason", reason)
    acting = judged.filter(F.col("reason").isNull())
    marks = acting.filter(~is_change)
    verified = marks.groupBy("userid").agg(F.min(F.struct("ts", "seq")).alias("c")).select(
        "userid", F.col("c.seq").alias("first_seq"), F.lit(True).alias("_verified"))
    repeated = (marks.select("seq", "userid").join(verified, "userid").filter(F.col("seq") != F.col("first_seq"))
                .select("seq", F.lit("already_verified").alias("reason")))
    changes = acting.filter(is_change)
    last = changes.groupBy("email").agg(F.max(F.struct("ts", "seq", "new_password")).alias("c")).select(
        "email", F.col("c.seq").alias("last_seq"), F.col("c.new_password").alias("new_password"))
    superseded = (changes.select("seq", "email").join(last, "email").filter(F.col("seq") != F.col("last_seq"))
                  .select("seq", F.lit("superseded").alias("reason")))
    changed = F.col("new_password").isNotNull()
    following = (users.join(verified.drop("first_seq"), "userid", "left").join(last, "email", "left")
                 .withColumn("verifiedemail", F.coalesce("_verified", "verifiedemail"))
                 .withColumn("password", F.when(changed, password_hash(F.col("email"), F.col("new_password")))
                             .otherwise(F.col("password")))
                 .select(*users.columns, changed.alias("password_changed")))
    return following, judged.filter(F.col("reason").isNotNull()).select("seq", "reason").unionByName(superseded).unionByName(repeated)


def message_outbox(tokens: DataFrame, users: DataFrame, host: str) -> DataFrame:
    """Recipient, subject and link of the mail that belongs to each token."""
    root = F.lit(f"https://{host}")

    def by_type(verify: Column, password: Column) -> Column:
        return F.when(F.col("type") == VERIFY, verify).otherwise(password)

    path = by_type(F.lit("/api/auth/verify/"), F.lit("/changePassword/"))
    recipients = users.filter(F.col("email").isNotNull()).select("userid", F.col("email").alias("recipient"))
    return tokens.filter(F.col("type").isin(VERIFY, PASSWORD)).join(recipients, "userid").select(
        "emailid", "userid", "recipient",
        by_type(F.lit("Confirm your email address"), F.lit("Reset your password")).alias("subject"),
        F.concat(root, path, F.col("userid").cast("string"), F.lit("/"), F.col("euuid")).alias("link"))
