"""Upstream registry: editions, accounts and teams, matched with the local tables.

The registry keeps its own ids. Local projects name their upstream project and edition;
people are matched by e-mail address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import body as B
from ..functions.ids import max_id, number_rows, seq_bucket
from ..functions.text import person
from .catalog import held_session
from .validation import request_reason

CLAIM_ROUTE = "/api/conf/validate-member"
# The conference's names of upstream account types; others stay as they are.
ROLE_NAMES = {"professor": "Advisor", "student": "Student Researcher"}


def of_kind(entries: DataFrame, kind: str) -> DataFrame:
    return entries.filter(F.col("kind") == kind)


def latest_edition(entries: DataFrame) -> Column:
    """The edition with the greatest start date, then the greatest id, as a scalar subquery."""
    last = F.max(F.struct("start_date", "session_id")).alias("last")
    return of_kind(entries, "session").agg(last).select("last.session_id").scalar()


def clean_members(up_users: DataFrame) -> DataFrame:
    """Upstream accounts with the conference's role names. Names missing from an account are
    taken from its e-mail address (``first.last12@...``)."""
    parts = F.split(F.split_part("email", F.lit("@"), F.lit(1)), r"\.")
    guess = F.col("first_name").isNull() & F.col("email").isNotNull()

    def capital(name: Column) -> Column:
        return F.concat(F.upper(F.left(name, F.lit(1))), name.substr(F.lit(2), F.length(name)))

    last = F.regexp_replace(capital(F.get(parts, F.lit(1))), r"(?s)[0-9].*", "")
    role = F.col("user_type")
    for upstream, local in ROLE_NAMES.items():
        role = F.when(F.col("user_type") == upstream, F.lit(local)).otherwise(role)
    return up_users.select(
        "user_id", F.when(guess, capital(F.get(parts, F.lit(0)))).otherwise(F.col("first_name")).alias("first_name"),
        F.when(guess, last).otherwise(F.col("last_name")).alias("last_name"), "email", role.alias("user_role"))


def team_links(entries: DataFrame, edition: Column) -> DataFrame:
    """Distinct (project_id, user_id) of the teams of one edition."""
    return (of_kind(entries, "member").filter((F.col("session_id") == edition) & F.col("project_id").isNotNull())
            .select("project_id", "user_id").distinct())


def _described(projects: DataFrame) -> DataFrame:
    """Title and abstract of each upstream project; the newest entry counts."""
    newest = F.max_by(F.struct("title", "abstract"), "entry_id").alias("p")
    return projects.groupBy("project_id").agg(newest).select("project_id", "p.title", "p.abstract")


def project_team(projects: DataFrame, up_users: DataFrame, entries: DataFrame) -> DataFrame:
    """Members of every local project in the latest edition, without deleted accounts."""
    members = clean_members(up_users.filter(~F.col("is_deleted")))
    local = projects.select("projectid", F.col("up_projectid").alias("project_id"))
    return (local.join(team_links(entries, latest_edition(entries)), "project_id").join(members, "user_id")
            .join(_described(of_kind(entries, "project")), "project_id", "left")
            .select("projectid", "user_id", "title", "abstract", "first_name", "last_name", "email", "user_role"))


def sync_projects(projects: DataFrame, entries: DataFrame) -> DataFrame:
    """The next catalog: projects of the latest edition current, all others retired.

    Nothing changes when the catalog already holds that edition, so a repeated run is harmless.
    """
    latest = latest_edition(entries)
    due = latest.isNotNull() & (held_session(projects) != latest)
    wanted = _described(of_kind(entries, "project").filter(
        (F.col("session_id") == latest) & F.col("project_id").isNotNull()))
    listed = wanted.select(F.col("project_id").alias("up_projectid"), latest.alias("up_sessionid"), F.lit(True).alias("_listed"))
    current = (F.when(due & F.col("_listed"), F.lit(True))
               .when(due & F.col("islatest"), F.lit(False)).otherwise(F.col("islatest")))
    kept = (projects.join(listed, ["up_projectid", "up_sessionid"], "left")
            .withColumn("islatest", current).select(*projects.columns))
    held = projects.filter(F.col("up_sessionid") == latest).select(F.col("up_projectid").alias("project_id"))
    fresh = wanted.filter(due).join(held, "project_id", "left_anti")
    added = number_rows(fresh, ["project_id"], seq_bucket("project_id"), "projectid", max_id(projects, "projectid"))
    return kept.unionByName(added.select(
        "projectid", F.col("project_id").alias("up_projectid"), latest.alias("up_sessionid"),
        F.col("title").alias("project_title"), F.col("abstract").alias("project_abstract"), F.lit(True).alias("islatest")))


def projects_for_email(up_users: DataFrame, entries: DataFrame) -> DataFrame:
    """Per e-mail address, the projects of the latest edition that its accounts belong to."""
    users = up_users.filter(F.col("email").isNotNull()).select("user_id", "email")
    return (users.join(team_links(entries, latest_edition(entries)), "user_id").groupBy("email")
            .agg(F.sort_array(F.collect_set("project_id")).alias("project_ids")))


def verify_project_claims(requests: DataFrame, projects: DataFrame, up_users: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge claims to be on the team of rooms: every claimed room must be one of the e-mail's."""
    v = B.parsed()
    claims = B.with_body(requests.filter(F.col("route") == CLAIM_ROUTE).dropDuplicates(["seq"]))
    claims = claims.withColumn("valid", request_reason().isNull()).select(
        "seq", "valid", F.when(F.col("valid"), B.string(v, "email")).alias("email"), B.array(v, "meeting_ids").alias("claimed"))
    # A person's rooms are few, so they travel as one array.
    mine = projects_for_email(up_users, entries).select("email", F.explode("project_ids").alias("up_projectid"))
    rooms = (mine.join(projects.select("projectid", "up_projectid"), "up_projectid", "left")
             .groupBy("email").agg(F.collect_set("projectid").alias("rooms")))
    own = F.forall("claimed", lambda e: B.element_is_json_number(e) & F.coalesce(
        F.array_contains("rooms", B.element_whole_number(e)), F.lit(False)))
    status = (F.when(~F.col("valid"), F.lit("invalid")).when(F.col("rooms").isNull(), F.lit("not_found"))
              .when((F.size("rooms") > 0) & own, F.lit("valid")).otherwise(F.lit("rejected")))
    return claims.join(rooms, "email", "left").select("seq", "email", status.alias("status"))


def membership_audit(participates: DataFrame, users: DataFrame, projects: DataFrame, up_users: DataFrame,
                     entries: DataFrame) -> DataFrame:
    """Team memberships given at registration against the registry, for the edition held locally."""
    edition = held_session(projects)
    current = projects.filter(F.col("islatest") & (F.col("up_sessionid") == edition)).select("projectid", "up_projectid")
    local = (participates.join(current, "projectid").join(users.select("userid", "email"), "userid")
             .select(person(F.col("email")).alias("email"), "up_projectid", F.lit(True).alias("local")))
    upstream = (team_links(entries, edition).join(up_users.filter(~F.col("is_deleted")).select("user_id", "email"), "user_id")
                .select(person(F.col("email")).alias("email"), F.col("project_id").alias("up_projectid"), F.lit(False).alias("local")))
    status = (F.when(F.bool_and("local"), F.lit("local_only")).when(F.bool_or("local"), F.lit("both"))
              .otherwise(F.lit("upstream_only")))
    return (local.unionByName(upstream).filter(F.col("email").isNotNull())
            .groupBy("email", "up_projectid").agg(status.alias("status")))


def company_engagement(representatives: DataFrame, meethistory: DataFrame, entries: DataFrame) -> DataFrame:
    """Room visits of each company's representatives, and whether it sponsors the latest edition."""
    staff = (representatives.select(person(F.col("company_name")).alias("company"), "userid")
             .filter(F.col("company").isNotNull()).distinct())
    visits = (meethistory.filter(F.col("projectid").isNotNull()).join(staff.select("userid"), "userid", "left_semi")
              .dropDuplicates(["meethistoryid"]).groupBy("userid", "projectid").agg(F.count(F.lit(1)).alias("visits")))
    sponsors = (of_kind(entries, "sponsor").filter(F.col("session_id") == latest_edition(entries))
                .select(person(F.col("title")).alias("company"), F.lit(True).alias("_sponsor")).distinct())
    counts = (staff.join(visits.withColumnRenamed("userid", "visitor"), F.col("userid") == F.col("visitor"), "left")
              .groupBy("company").agg(F.countDistinct("userid").alias("representatives"),
                                      F.countDistinct("visitor").alias("visitors"), F.countDistinct("projectid").alias("rooms"),
                                      F.coalesce(F.sum("visits"), F.lit(0)).cast("bigint").alias("visits")))
    return (counts.join(sponsors, "company", "left")
            .select(*counts.columns, F.coalesce("_sponsor", F.lit(False)).alias("is_sponsor")))
