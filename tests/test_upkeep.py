"""The night's catalogue upkeep against a replay of the requests one at a time."""

import json
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from classbook.operators.changes.upkeep import ROUTES, maintain_catalogues
from classbook.operators.timeline import add_up_links, highest_open
from tests import bruteforce as B

ROLE = "roleId BIGINT, roleName STRING, roleDescription STRING, roleOrderId INT"
LOOKUP = "lookupId BIGINT, kind STRING, name STRING, description STRING, cost DECIMAL(10,2), number INT"
FIELDS = {"role": ("roleId", "roleName", "roleDescription"), "skill": ("skillId", "skillName", "skillDescription"),
          "plan": ("planId", "planName", "planDescription")}


def number(x):
    if isinstance(x, str) and (not x.isascii() or not x.isdigit()):
        return None
    return B.as_id(x)


def price(x):
    if B.is_number(x) or isinstance(x, str) and x.replace(".", "", 1).isdigit():
        return Decimal(str(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return None


def replay(roles, lookups, requests):
    """Entries by (catalogue, id) and outcomes by request."""
    state = {("role", i): [n, d, None, r] for i, n, d, r in roles}
    state |= {(k, i): [n if k == "skill" else None, d, c if k == "plan" else None, None]
              for i, k, n, d, c, _ in lookups if k in ("skill", "plan")}
    top = {c: max([i for k, i in state if k == c], default=0) for c in ROUTES}
    outcomes = {}
    for rid, route, body in sorted(requests):
        catalogue, action = next((c, a) for c, acts in ROUTES.items() for a, r in acts.items() if r == route)
        key, name, description = FIELDS[catalogue]
        obj = B.load_json(body)
        if not isinstance(obj, dict):
            outcomes[rid] = "invalid", None
            continue
        sent = obj.get("planCost")
        cost = price(sent) if catalogue == "plan" else None
        if catalogue == "plan" and cost is None and (action == "add" or action == "update" and sent is not None):
            outcomes[rid] = "invalid", None
            continue
        content = [obj.get(name) if catalogue != "plan" else None, obj.get(description), cost]
        if action == "add":
            top[catalogue] += 1
            ranks = [e[3] for (c, _), e in state.items() if c == "role"]
            state[catalogue, top[catalogue]] = [*content, max(ranks, default=0) + 1 if catalogue == "role" else None]
            outcomes[rid] = "ok", top[catalogue]
            continue
        at = catalogue, number(obj.get(key))
        outcomes[rid] = "ok" if at in state else "not_found", None
        if at in state and action == "delete":
            del state[at]
        elif at in state:
            state[at][:3] = content
    return state, outcomes


def compare(spark, roles, lookups, requests):
    frame = spark.createDataFrame(requests, "request_id BIGINT, route STRING, body STRING")
    result = maintain_catalogues(spark.createDataFrame(roles, ROLE), spark.createDataFrame(lookups, LOOKUP), frame)
    got = {(r.catalogue, r.id): [r.name, r.description, r.cost, r["rank"]] for t in result.tables.values() for r in t.collect()}
    state, outcomes = replay(roles, lookups, requests)
    assert got == state
    assert {r.request_id: (r.status, r.new_id) for r in result.outcomes.collect()} == outcomes


@pytest.mark.parametrize("seed,adds,deletes", [(1, 3, 3), (2, 6, 1), (3, 2, 6)])
def test_many_made_up_requests(spark, seed, adds, deletes):
    """Entries are edited and deleted in the night in which they are added, and clients send requests again."""
    rnd = random.Random(seed)
    roles = [(i, f"r{i}", None, rnd.randint(1, 9)) for i in (1, 2, 3, 7)]
    lookups = [(i, k, f"n{i}", "d", Decimal("5.00"), None) for k in ("skill", "plan", "duration") for i in (1, 2, 4)]
    requests = []
    for rid in range(100, 340):
        catalogue = rnd.choice(["role", "role", "skill", "plan"])
        action = rnd.choice(["add"] * adds + ["update"] * 2 + ["delete"] * deletes)
        key, name, description = FIELDS[catalogue]
        near = rnd.randint(1, 8 + (rid - 100) // 6)
        body = {key: rnd.choice([near, str(near), near, f" {near}", None, 2.5]), name: f"x{rid}", "planCost": rnd.choice([1, "2.345", "", None, "abc", 7.125])}
        if rnd.random() < 0.8:
            body[description] = rnd.choice(["text", "", None])
        text = json.dumps(body) if rnd.random() < 0.95 else rnd.choice(["", "[1]", '{"a":'])
        requests.append((rid * 3, ROUTES[catalogue][action], text))
        if rnd.random() < 0.1:
            requests.append((rid * 3 + 1, ROUTES[catalogue][action], text))
    compare(spark, roles, lookups, requests)


def test_no_roles_no_requests_and_no_other_routes(spark):
    add, remove = ROUTES["role"]["add"], ROUTES["role"]["delete"]
    compare(spark, [], [], [(5, add, "{}"), (6, add, "{}"), (7, remove, '{"roleId": 2}'), (8, add, "{}"), (9, remove, '{"roleId": "1"}'),
                            (10, remove, '{"roleId": 3}'), (11, remove, '{"roleId": 3}'), (12, add, '{"roleName": "a"}')])
    compare(spark, [(1, "a", "b", -4)], [], [])


def test_given_tables(spark, data_root):
    for scale in ("sf0.01", "odd"):
        tables = {t: spark.read.parquet(f"{data_root}/{scale}/{t}.parquet") for t in ("roles", "lookups", "catalogue_requests")}
        rows = [[tuple(r) for r in tables[t].select(*cols).collect()] for t, cols in (
            ("roles", ["roleId", "roleName", "roleDescription", "roleOrderId"]),
            ("lookups", ["lookupId", "kind", "name", "description", "cost", "number"]),
            ("catalogue_requests", ["request_id", "route", "body"]))]
        compare(spark, *rows)


def test_highest_open_span_matches_a_plain_search(spark):
    rnd = random.Random(4)
    spans = [(rnd.choice([None, a := rnd.randint(0, 90)]), rnd.choice([None, a + rnd.randint(0, 30)]), v) for v in range(60)]
    moments = rnd.sample(range(10, 95), 50)
    got = highest_open(spark.createDataFrame(spans, "opens BIGINT, closes BIGINT, value BIGINT"),
                       spark.createDataFrame([(m,) for m in moments], "moment BIGINT"), min(moments), max(moments))
    want = {m: max((v for a, b, v in spans if (a is None or a < m) and (b is None or m < b)), default=None) for m in moments}
    assert {r.moment: r.value for r in got.collect()} == {m: v for m, v in want.items() if v is not None}


def test_links_of_a_long_chain(spark):
    links = spark.range(1, 40).selectExpr("id", "if(id > 1, id - 1, null) AS parent", "if(id > 1, 1L, 10L) AS amount")
    assert {r.id: r.total for r in add_up_links(links).collect()} == {i: 9 + i for i in range(1, 40)}
