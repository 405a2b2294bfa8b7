"""Plain-Python readings of request bodies, written straight from the rules, to check the Spark readers."""

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import duckdb

MISSING = object()


def _no_constants(name):
    raise ValueError(name)


def load_json(body):
    """The parsed body, or MISSING when it is not valid JSON."""
    if body is None:
        return MISSING
    try:
        return json.loads(body, parse_constant=_no_constants)
    except ValueError:
        return MISSING


def requests(tables_dir, route=None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    q = f"SELECT request_id, receivedAt, route, body FROM read_parquet('{tables_dir}/api_requests.parquet')"
    if route:
        q += f" WHERE route = '{route}'"
    out = []
    for rid, at, rt, body in con.sql(q).fetchall():
        out.append((rid, at.astimezone(dt.timezone.utc).replace(tzinfo=None), rt, body, load_json(body)))
    return out


def objects(tables_dir, route):
    return [(rid, at, body, obj) for rid, at, _, body, obj in requests(tables_dir, route) if isinstance(obj, dict)]


def is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def as_id(x):
    if is_number(x):
        return int(x) if float(x).is_integer() else None
    if isinstance(x, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", x):
        return int(x.strip())
    return None


def parse_clock(text):
    if not isinstance(text, str):
        return None
    parts = text.split(" ")
    clock = parts[0]
    suffix = parts[1] if len(parts) > 1 else None
    fields = clock.split(":")
    if len(fields) < 2 or not re.fullmatch(r"[0-9]+", fields[0]) or not re.fullmatch(r"[0-9]+", fields[1]):
        return None
    h, m = int(fields[0]), int(fields[1])
    if suffix == "PM" and h < 12:
        h += 12
    if suffix == "AM" and h == 12:
        h = 0
    return h * 3600 + m * 60


JS_SPACE = " \t\n\r\x0b\x0c ﻿                　"


def js_trim(s):
    return None if s is None else s.strip(JS_SPACE)


def leading_int(x):
    if x == "":
        return 0
    if is_number(x):
        return int(x)
    if isinstance(x, str):
        m = re.match(r"[" + JS_SPACE + r"]*([+-]?[0-9]+)", x)
        return int(m.group(1)) if m else None
    return None


def leading_money(x):
    if x == "":
        return Decimal("0.00")
    if is_number(x):
        return Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    if isinstance(x, str):
        m = re.match(r"[" + JS_SPACE + r"]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)", x)
        if m:
            return Decimal(m.group(1)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return None


def truthy(obj, name, if_empty=False, if_absent=False):
    if name not in obj:
        return if_absent
    x = obj[name]
    if x is None:
        return False
    if isinstance(x, bool):
        return x
    if is_number(x):
        return x != 0
    if isinstance(x, str):
        return if_empty if x == "" else True
    return True


def id_list(x):
    if isinstance(x, list):
        if all(isinstance(e, int) and not isinstance(e, bool) for e in x):
            return list(x), True
        return None, False
    if isinstance(x, str):
        if x == "":
            return [], True
        parts = [js_trim(p) for p in x.split(",")]
        if all(re.fullmatch(r"[+-]?[0-9]+", p) for p in parts):
            return [int(p) for p in parts], True
    return None, False


def utc_date(text):
    if not isinstance(text, str):
        return None
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return dt.date.fromisoformat(text)
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc)
    return t.date()
