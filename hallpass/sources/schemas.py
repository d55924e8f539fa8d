"""Fixed schemas of the domain tables; jobs never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
_D, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(("userid", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
                     ("password", _S), ("user_role", _S), ("gender", _S), ("verifiedemail", _B)),
    "student_researchers": _schema(("studentid", _L), ("userid", _L), ("department", _S),
                                   ("grad_date", _S), ("ispm", _B), ("validatedmember", _B)),
    "advisors": _schema(("advisorid", _L), ("userid", _L), ("validatedmember", _B)),
    "company_representatives": _schema(("representativeid", _L), ("userid", _L),
                                       ("company_name", _S)),
    "admins": _schema(("adminid", _L), ("userid", _L)),
    "projects": _schema(("projectid", _L), ("up_projectid", _L), ("up_sessionid", _L),
                        ("project_title", _S), ("project_abstract", _S), ("islatest", _B)),
    "participates": _schema(("userid", _L), ("projectid", _L)),
    "schedule": _schema(("meetid", _L), ("adminid", _L), ("projectid", _L), ("starttime", _TS),
                        ("duration", _I), ("title", _S), ("e_date", _D), ("isdeleted", _B)),
    "meethistory": _schema(("meethistoryid", _L), ("userid", _L), ("projectid", _L),
                           ("jointime", _TS)),
    "inperson_users": _schema(("uid", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
                              ("gender", _S), ("user_role", _S), ("major", _S), ("grad_date", _S),
                              ("department", _S), ("company_name", _S), ("live_date", _D)),
    "meeting_snapshots": _schema(("snapshot_id", _L), ("projectid", _L), ("call", _S),
                                 ("polled_at", _TS), ("xml", _S)),
    "requests": _schema(("seq", _L), ("ts", _TS), ("sid", _S), ("userid", _L), ("method", _S),
                        ("route", _S), ("body", _S)),
    "tokens": _schema(("emailid", _L), ("userid", _L), ("euuid", _S), ("expiration", _TS),
                      ("type", _S)),
    "stage_messages": _schema(("seq", _L), ("stage", _S), ("message", _S)),
    "up_users": _schema(("user_id", _L), ("email", _S), ("first_name", _S), ("last_name", _S),
                        ("user_type", _S), ("is_deleted", _B)),
    "up_entries": _schema(("entry_id", _L), ("kind", _S), ("session_id", _L), ("project_id", _L),
                          ("user_id", _L), ("title", _S), ("abstract", _S), ("logo_id", _L),
                          ("link", _S), ("start_date", _D), ("end_date", _D)),
}

DOMAIN_TABLES: tuple[str, ...] = tuple(SCHEMAS)
