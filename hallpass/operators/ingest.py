"""Validated bulk ingest from the request log: accounts, role rows, team links,
walk-in check-ins and member approvals.

New ids are the table's existing maximum plus 1, 2, ... in log order, numbered with
``number_rows`` (per-bucket row numbers plus bucket offsets), never a global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import body as B
from ..functions.ids import max_id, number_rows, seq_bucket
from .validation import REGISTER_ROUTE, registration_reason, request_reason

STUDENT = "Student Researcher"
ADVISOR = "Advisor"
COMPANY = "Company Representative"
CHECK_IN_ROUTE = "/api/conf/live-attendance"
APPROVAL_ROUTE = "/api/conf/validateResearchMember"
USER_COLUMNS = ("userid", "first_name", "last_name", "email", "password", "user_role", "gender",
                "verifiedemail")
CHECK_IN_FIELDS = ("first_name", "last_name", "email", "gender", "user_role", "major", "grad_date",
                   "department", "company_name")
ROLE_TABLES = (
    (STUDENT, "student_researchers", "studentid"),
    (ADVISOR, "advisors", "advisorid"),
    (COMPANY, "company_representatives", "representativeid"),
)


def password_hash(email: Column, password: Column) -> Column:
    """One-way salted hash of a password (salted with the account's e-mail)."""
    return F.sha2(F.concat(F.coalesce(email, F.lit("")), F.lit(":"), password), 256)


def registrations(requests: DataFrame) -> DataFrame:
    """Distinct registration requests with their validation reason and parsed body."""
    regs = B.with_body(requests.filter(F.col("route") == REGISTER_ROUTE).dropDuplicates(["seq"]))
    return regs.select("seq", "ts", "body", B.parsed().alias("v"), registration_reason().alias("reason"))


def register_users(users: DataFrame, regs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Append an account per valid registration whose e-mail is unused.

    Returns (next users table, rejects with seq and reason, the added accounts with seq
    and body). The first valid registration of an e-mail wins; e-mails held by a local
    account are taken.
    """
    v = F.col("v")
    valid = (regs.filter(F.col("reason").isNull())
             .withColumn("email", B.string(v, "email")))
    held = users.select("email").filter(F.col("email").isNotNull()).distinct()
    free = valid.join(held, "email", "left_anti")
    first = free.groupBy("email").agg(F.min("seq").alias("seq"))
    taken = free.join(first, ["email", "seq"])
    gender = B.string(v, "gender")
    gender = F.lower(F.when(gender == "Undisclosed", F.lit("other")).otherwise(gender))
    accounts = number_rows(taken, ["seq"], seq_bucket("seq"), "userid", max_id(users, "userid"))
    added = accounts.select(
        "seq", "ts", "body", "v", "userid", B.string(v, "first_name").alias("first_name"),
        B.string(v, "last_name").alias("last_name"), "email",
        password_hash(F.col("email"), B.string(v, "password")).alias("password"),
        B.string(v, "user_role").alias("user_role"), gender.alias("gender"),
        F.lit(False).alias("verifiedemail"))
    rejects = (regs.filter(F.col("reason").isNotNull()).select("seq", "reason")
               .unionByName(valid.join(taken.select("seq"), "seq", "left_anti")
                            .select("seq", F.lit("email_taken").alias("reason"))))
    next_users = users.select(*USER_COLUMNS).unionByName(added.select(*USER_COLUMNS))
    return next_users, rejects, added


def register_role_details(added: DataFrame, student_researchers: DataFrame,
                          advisors: DataFrame, company_representatives: DataFrame) -> DataFrame:
    """Role-table rows of the added accounts, ids numbered per table in userid order."""
    v = F.col("v")
    existing = {"student_researchers": max_id(student_researchers, "studentid"),
                "advisors": max_id(advisors, "advisorid"),
                "company_representatives": max_id(company_representatives, "representativeid")}
    parts = []
    for role, table, _ in ROLE_TABLES:
        rows = added.filter(F.col("user_role") == role)
        numbered = number_rows(rows, ["userid"], seq_bucket("userid"), "role_id", existing[table])
        is_student = role == STUDENT
        parts.append(numbered.select(
            F.lit(table).alias("role_table"), "role_id", "userid",
            (B.string(v, "department") if is_student else F.lit(None).cast("string")).alias("department"),
            (B.string(v, "grad_date") if is_student else F.lit(None).cast("string")).alias("grad_date"),
            (B.boolean(v, "ispm") if is_student else F.lit(None).cast("boolean")).alias("ispm"),
            (B.string(v, "company_name") if role == COMPANY else F.lit(None).cast("string"))
            .alias("company_name"),
            F.lit(None).cast("boolean").alias("validatedmember")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def role_table_rows(details: DataFrame, table: str, existing: DataFrame) -> DataFrame:
    """The next version of one role table: existing rows plus the new ones."""
    new = details.filter(F.col("role_table") == table)
    if table == "student_researchers":
        new = new.select(F.col("role_id").alias("studentid"), "userid", "department", "grad_date",
                         "ispm", "validatedmember")
    elif table == "advisors":
        new = new.select(F.col("role_id").alias("advisorid"), "userid", "validatedmember")
    else:
        new = new.select(F.col("role_id").alias("representativeid"), "userid", "company_name")
    return existing.unionByName(new)


def link_projects(added: DataFrame, projects: DataFrame, participates: DataFrame
                  ) -> tuple[DataFrame, DataFrame]:
    """Team memberships listed by new students and advisors; unknown projects rejected."""
    v = F.col("v")
    listed = (added.filter(F.col("user_role").isin(STUDENT, ADVISOR))
              .select("userid", F.explode(B.array(v, "projectids")).alias("e"))
              .select("userid", B.element_whole_number(F.col("e")).alias("projectid"),
                      F.to_json("e").alias("listed"))
              .dropDuplicates(["userid", "listed"]))
    known = projects.select("projectid").distinct()
    ok = listed.filter(F.col("projectid").isNotNull()).join(known, "projectid", "left_semi") \
        .select("userid", "projectid").distinct()
    fresh = ok.join(participates, ["userid", "projectid"], "left_anti")
    rejects = (listed.join(known, "projectid", "left_anti")
               .select("userid", "projectid", "listed"))
    return participates.select("userid", "projectid").unionByName(fresh), rejects


def record_check_ins(requests: DataFrame, inperson_users: DataFrame) -> DataFrame:
    """Append every walk-in check-in request as typed, uid = max + 1, 2, ... by seq."""
    v = F.col("v")
    ins = (requests.filter((F.col("method") == "POST") & (F.col("route") == CHECK_IN_ROUTE))
           .dropDuplicates(["seq"]).withColumn("v", B.parse("body")).filter(B.is_object(v)))
    numbered = number_rows(ins, ["seq"], seq_bucket("seq"), "uid", max_id(inperson_users, "uid"))
    new = numbered.select("uid", *[B.string(v, f).alias(f) for f in CHECK_IN_FIELDS],
                          F.to_date("ts").alias("live_date"))
    return inperson_users.unionByName(new)


def approvals(labelled: DataFrame, student_researchers: DataFrame, advisors: DataFrame
              ) -> DataFrame:
    """Member approvals with status: access status, invalid, bad_role, not_found or ok."""
    v = B.parsed()
    asks = B.with_body(labelled.filter(F.col("route") == APPROVAL_ROUTE)).select(
        "seq", "status", B.whole_number(v, "userid").alias("userid"),
        B.string(v, "user_role").alias("user_role"), request_reason().alias("reason"))
    students = student_researchers.select("userid").distinct().withColumn("_s", F.lit(True))
    advisor_ids = advisors.select("userid").distinct().withColumn("_a", F.lit(True))
    asks = asks.join(students, "userid", "left").join(advisor_ids, "userid", "left")
    role = F.col("user_role")
    found = (F.when(role == STUDENT, F.col("_s").isNotNull())
             .when(role == ADVISOR, F.col("_a").isNotNull()))
    outcome = (F.when(F.col("status") != 200, F.col("status").cast("string"))
               .when(F.col("reason").isNotNull(), F.lit("invalid"))
               .when(~F.coalesce(role.isin(STUDENT, ADVISOR), F.lit(False)), F.lit("bad_role"))
               .when(~F.coalesce(found, F.lit(False)), F.lit("not_found"))
               .otherwise(F.lit("ok")))
    return asks.select("seq", "userid", "user_role", outcome.alias("status"))


def approve(table: DataFrame, outcomes: DataFrame, role: str) -> DataFrame:
    """The rows of the users approved for ``role``, with validatedmember set to true."""
    approved = (outcomes.filter((F.col("status") == "ok") & (F.col("user_role") == role))
                .select("userid"))
    return table.join(approved, "userid", "left_semi").withColumn("validatedmember", F.lit(True))
