"""Field rules for request bodies: every request becomes a row with the first failing field.

Bodies are parsed once into a VARIANT; each rule is a boolean column, and the reason
is the name of the first rule that fails (NULL when all pass). An unknown key fails
as 'unknown_key' after the field rules; a body that is not a JSON object fails as
'body' before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import body as B
from ..functions.dates import is_date
from ..functions.text import is_email, length_between

REGISTER_ROUTE = "/api/auth/register"
STUDENT = "Student Researcher"
ADVISOR = "Advisor"
COMPANY = "Company Representative"

USER_KEYS = ("email", "password", "first_name", "last_name", "gender", "user_role")
ROLE_KEYS = {
    STUDENT: ("projectids", "department", "grad_date", "ispm"),
    ADVISOR: ("projectids",),
    COMPANY: ("company_name",),
}
NEW_PASSWORD_PATTERN = r"^[a-zA-Z0-9!@#$%^&*()]{3,30}\z"


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition is false, else NULL."""
    reason = None
    for name, ok in rules:
        failed = ~F.coalesce(ok, F.lit(False))
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return reason if reason is not None else F.lit(None).cast("string")


def _chain(*parts: Column) -> Column:
    """Concatenate CASE chains: the first non-NULL reason wins."""
    return F.coalesce(*parts)


def email_ok(v: Column, key: str = "email") -> Column:
    return B.is_string(v, key) & is_email(B.string(v, key))


def text_ok(v: Column, key: str, low: int = 1, high: int = 30) -> Column:
    return B.is_string(v, key) & length_between(B.string(v, key), low, high)


def date_ok(v: Column, key: str) -> Column:
    return B.is_string(v, key) & is_date(B.string(v, key))


def number_list_ok(v: Column, key: str) -> Column:
    items = B.array(v, key)
    return (B.is_array(v, key) & (F.size(items) > 0)
            & F.forall(items, B.element_is_number))


def optional(v: Column, key: str, ok: Column) -> Column:
    return ~B.present(v, key) | ok


REGISTRATION_KEYS = sorted(set(USER_KEYS) | {k for keys in ROLE_KEYS.values() for k in keys})


def registration_reason(fields: "B.Fields | None" = None) -> Column:
    """First failing registration field, 'unknown_key', 'body' or NULL (over ``with_body``,
    or ``with_fields`` of REGISTRATION_KEYS for ``fields``)."""
    v = B.parsed() if fields is None else (B.parsed(), fields)
    role = B.string(v, "user_role")
    is_role = {name: F.coalesce(role == name, F.lit(False)) for name in ROLE_KEYS}
    rules = [
        ("email", email_ok(v)),
        ("password", B.nonempty_string(v, "password")),
        ("first_name", text_ok(v, "first_name")),
        ("last_name", text_ok(v, "last_name")),
        ("gender", text_ok(v, "gender") & B.string(v, "gender").rlike(r"^[A-Za-z0-9]+\z")),
        ("user_role", text_ok(v, "user_role")),
        ("projectids", ~(is_role[STUDENT] | is_role[ADVISOR]) | number_list_ok(v, "projectids")),
        ("department", ~is_role[STUDENT] | text_ok(v, "department")),
        ("grad_date", ~is_role[STUDENT] | date_ok(v, "grad_date")),
        ("ispm", ~is_role[STUDENT] | B.is_boolean(v, "ispm")),
        ("company_name", ~is_role[COMPANY] | text_ok(v, "company_name")),
    ]
    allowed = F.lit(None).cast("array<string>")
    chain = None
    for name, extra in ROLE_KEYS.items():
        keys = F.array(*[F.lit(k) for k in USER_KEYS + extra])
        chain = F.when(is_role[name], keys) if chain is None else chain.when(is_role[name], keys)
    allowed = chain.otherwise(F.array(*[F.lit(k) for k in USER_KEYS]))
    field_reason = first_failure(rules)
    unknown = F.when(B.unknown_keys(B.parsed_keys(), allowed), F.lit("unknown_key"))
    return F.when(~B.is_object(v), F.lit("body")).otherwise(_chain(field_reason, unknown))


def validate_registrations(requests: DataFrame) -> DataFrame:
    regs = B.with_fields(requests.filter(F.col("route") == REGISTER_ROUTE).dropDuplicates(["seq"]),
                         REGISTRATION_KEYS)
    reason = registration_reason(B.Fields(REGISTRATION_KEYS))
    return regs.select("seq", reason.isNull().alias("valid"), reason.alias("reason"))


# Field rules of the other payload kinds, keyed by (method or None, route). Each rule
# is (field, kind, required); kinds: number, string, email, text30, date, boolean,
# array, password. Listed order is the order in which failures are reported.
REQUEST_RULES: dict[tuple[str | None, str], list[tuple[str, str, bool]]] = {
    (None, "/api/auth/login"): [("email", "email", True), ("password", "string", True)],
    ("POST", "/api/conf/announcement"): [("message", "string", True), ("date", "date", True)],
    (None, "/api/auth/forgot-pass"): [("user_id", "number", True), ("euuid", "string", True),
                                      ("new_password", "password", False),
                                      ("email", "email", False)],
    (None, "/api/video/join"): [("meeting_id", "number", True)],
    (None, "/api/video/end"): [("meeting_id", "number", True)],
    (None, "/api/video/join-stage"): [],
    (None, "/api/conf/qna/info"): [("meeting_id", "number", True), ("bbb", "boolean", False)],
    (None, "/api/conf/validate-member"): [("meeting_ids", "array", True),
                                          ("email", "string", True)],
    (None, "/api/conf/validateResearchMember"): [("userid", "number", True),
                                                 ("user_role", "text30", True)],
    (None, "/api/conf/schedule/projects"): [("session_id", "number", False),
                                            ("update", "boolean", False)],
    (None, "/api/conf/rooms/status"): [("date", "date", True)],
    ("GET", "/api/conf/schedule/events"): [],
    (None, "/api/auth/verify/:userID/:euuid"): [("userID", "number", True),
                                                ("euuid", "string", True)],
    ("DELETE", "/api/conf/announcement/:announcementID"): [("announcement_id", "number", True)],
    ("GET", "/api/conf/schedule/events/:eventID"): [("eventID", "number", True)],
    ("DELETE", "/api/conf/schedule/events/:eventID"): [("eventID", "number", True)],
}
SCHEDULE_QUERY_KEYS = ("upcoming", "time", "date", "all")


def _kind_ok(v: Column, key: str, kind: str) -> Column:
    if kind == "number":
        return B.is_number(v, key)
    if kind == "string":
        return B.nonempty_string(v, key)
    if kind == "email":
        return email_ok(v, key)
    if kind == "text30":
        return text_ok(v, key)
    if kind == "date":
        return date_ok(v, key)
    if kind == "boolean":
        return B.is_boolean(v, key)
    if kind == "array":
        return B.is_array(v, key)
    if kind == "password":
        return B.is_string(v, key) & F.coalesce(B.string(v, key).rlike(NEW_PASSWORD_PATTERN),
                                                F.lit(False))
    raise ValueError(kind)


def route_matches(method: str | None, route: str) -> Column:
    cond = F.col("route") == route
    return cond if method is None else cond & (F.col("method") == method)


def _schedule_query_reason(v: Column) -> Column:
    upcoming = B.is_true(v, "upcoming")
    rules = [
        ("upcoming", optional(v, "upcoming", B.is_boolean(v, "upcoming"))),
        ("time", ~upcoming | B.nonempty_string(v, "time")),
        ("date", ~upcoming | date_ok(v, "date")),
        ("all", optional(v, "all", B.is_boolean(v, "all"))),
    ]
    unknown = F.when(B.unknown_keys(B.parsed_keys(), list(SCHEDULE_QUERY_KEYS)), F.lit("unknown_key"))
    return _chain(first_failure(rules), unknown)


def rule_keys() -> list[str]:
    """Every body key some request rule reads."""
    keys = {k for rules in REQUEST_RULES.values() for k, _, _ in rules} | set(SCHEDULE_QUERY_KEYS)
    return sorted(keys)


def request_reason(fields: "B.Fields | None" = None, routes: tuple[str, ...] | None = None) -> Column:
    """Reason of the first failure under the rules of the request's route (NULL = valid),
    over a frame prepared with ``with_body`` (or ``with_fields`` for ``fields``).

    ``routes`` names the only routes in the frame, which keeps the expression small."""
    v = B.parsed() if fields is None else (B.parsed(), fields)
    chain = None
    for (method, route), rules in REQUEST_RULES.items():
        if routes and route not in routes:
            continue
        if route == "/api/conf/schedule/events" and method == "GET":
            reason = _schedule_query_reason(v)
        else:
            checks = [(key, _kind_ok(v, key, kind) if required else
                       optional(v, key, _kind_ok(v, key, kind))) for key, kind, required in rules]
            unknown = F.when(B.unknown_keys(B.parsed_keys(), [k for k, _, _ in rules]),
                             F.lit("unknown_key"))
            reason = _chain(first_failure(checks), unknown)
        cond = route_matches(method, route)
        chain = F.when(cond, reason) if chain is None else chain.when(cond, reason)
    return F.when(~B.is_object(v), F.lit("body")).otherwise(chain)


def has_request_rules() -> Column:
    cond = F.lit(False)
    for method, route in REQUEST_RULES:
        cond = cond | route_matches(method, route)
    return cond


def validate_requests(requests: DataFrame) -> DataFrame:
    keys = rule_keys()
    rows = B.with_fields(requests.filter(has_request_rules()).dropDuplicates(["seq"]), keys)
    reason = request_reason(B.Fields(keys))
    return rows.select("seq", "route", reason.isNull().alias("valid"), reason.alias("reason"))


def screen_emails(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Registration e-mails with the number of requests carrying them and whether a
    local account already holds them (exact, case-sensitive match)."""
    v = B.parsed()
    regs = (B.with_body(requests.filter(F.col("route") == REGISTER_ROUTE).dropDuplicates(["seq"]))
            .select("seq", F.when(B.is_object(v), B.string(v, "email")).alias("email"))
            .filter(F.col("email").isNotNull()))
    counted = regs.groupBy("email").agg(F.count(F.lit(1)).alias("requests"))
    held = users.select("email").filter(F.col("email").isNotNull()).distinct() \
        .withColumn("registered", F.lit(True))
    return (counted.join(held, "email", "left")
            .select("email", F.coalesce("registered", F.lit(False)).alias("registered"),
                    F.col("requests").cast("bigint").alias("requests")))
