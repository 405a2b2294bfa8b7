"""Nightly upkeep of the catalogues that all tenants share: roles, skills and membership plans.

Requests count one after the other, yet none is replayed. New ids are never reused, so an entry lives from the request
that adds it to the first later one that deletes it, and its latest edit within that time stands. Only the rank of a new
role depends on the roles before it: it is one more than the highest rank then left, which is that of the latest
added role still there or, without one, the highest of the given roles. These links are then added up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.functions import payload as P
from classbook.operators.changes.base import ChangeResult, INVALID, NOT_FOUND, OK
from classbook.operators.ordering import allocate_ids
from classbook.operators.timeline import add_up_links, highest_open
from classbook.session import checkpoint_root
from classbook.sources.requests import requests_for

# Where requests for each catalogue arrive, and what the fields of their bodies are called.
ROUTES = {
    "role": {"add": "/role/add-role", "update": "/role/update-role", "delete": "/role/delete-role"},
    "skill": {"add": "/skill/add-skill", "update": "/skill/update-skill", "delete": "/skill/delete-skill"},
    "plan": {"add": "/membership-plan/add-plan", "update": "/membership-plan/update-plan",
             "delete": "/membership-plan/delete-plan"},
}
FIELDS = {"role": ("roleId", "roleName", "roleDescription"), "skill": ("skillId", "skillName", "skillDescription"),
          "plan": ("planId", None, "planDescription")}
KEY = ["catalogue", "id"]
CONTENT = ["name", "description", "cost"]


def given_entries(roles: DataFrame, lookups: DataFrame) -> DataFrame:
    """Roles, skills and plans as one table: catalogue, id, name, description, cost and rank."""
    none = F.lit(None)
    of_roles = roles.select(
        F.lit("role").alias("catalogue"), F.col("roleId").alias("id"), F.col("roleName").alias("name"),
        F.col("roleDescription").alias("description"), none.cast("decimal(10,2)").alias("cost"),
        F.col("roleOrderId").alias("rank"))
    plan = F.col("kind") == "plan"
    others = lookups.where(F.col("kind").isin("skill", "plan")).select(
        F.col("kind").alias("catalogue"), F.col("lookupId").alias("id"), F.when(~plan, F.col("name")).alias("name"),
        "description", F.when(plan, F.col("cost")).cast("decimal(10,2)").alias("cost"), none.cast("int").alias("rank"))
    return of_roles.unionByName(others)


def _read(requests: DataFrame, catalogue: str) -> DataFrame:
    """What each request for one catalogue wants: action, id, the new content, and whether it can be read."""
    actions, (key, name, description) = ROUTES[catalogue], FIELDS[catalogue]
    v, route = F.col("v"), F.col("route")
    read = requests_for(requests, *actions.values()).select(
        "request_id", F.lit(catalogue).alias("catalogue"),
        F.when(route == actions["add"], "add").when(route == actions["update"], "update").otherwise("delete").alias("action"),
        "is_object", P.plain_id(v, key).alias("id"),
        (P.as_js_string(v, name) if name else F.lit(None).cast("string")).alias("name"),
        P.as_js_string(v, description).alias("description"),
        (P.decimal_money(v, "planCost") if catalogue == "plan" else F.lit(None)).cast("decimal(10,2)").alias("cost"),
        (P.present(v, "planCost") & ~P.is_null_value(v, "planCost")).alias("priced"))
    fair = {"plan": F.col("cost").isNotNull() | (F.col("action") == "delete") | ((F.col("action") == "update") & ~F.col("priced"))}
    return read.withColumn("readable", F.col("is_object") & fair.get(catalogue, F.lit(True))).drop("is_object", "priced")


def _with_ranks(entries: DataFrame) -> DataFrame:
    """Entries with the rank of every role that was added: one more than the highest when its request arrived."""
    roles = entries.where("catalogue = 'role'")
    added = roles.where("since IS NOT NULL")
    first, last = added.agg(F.min("since"), F.max("since")).first()
    if first is None:
        return entries
    spans = roles.select(F.col("since").alias("opens"), F.col("until").alias("closes"), F.struct(
        F.col("since").isNotNull().alias("added"), F.coalesce("since", "rank").alias("height")).alias("value"))
    before = highest_open(spans, added.select(F.col("since").alias("moment")), first, last)
    one_up = added.join(before, F.col("since") == F.col("moment"), "left").select(
        F.col("since").alias("id"), F.when(F.col("value.added"), F.col("value.height")).alias("parent"),
        F.when(F.col("value.added"), 1).otherwise(F.coalesce("value.height", F.lit(0)) + 1).cast("bigint").alias("amount"))
    ranks = add_up_links(one_up).select(F.lit("role").alias("catalogue"), F.col("id").alias("since"), "total")
    return entries.join(ranks, ["catalogue", "since"], "left").withColumn(
        "rank", F.coalesce(F.col("total").try_cast("int"), "rank")).drop("total")


def maintain_catalogues(roles: DataFrame, lookups: DataFrame, requests: DataFrame) -> ChangeResult:
    """Apply all requests to add, edit and delete roles, skills and plans, in the order of their ids.

    Returns the resulting entries of each catalogue (``roles``, ``skills``, ``plans``; all with catalogue, id, name,
    description, cost and rank) and an outcome per request. An edit overwrites name, description and cost, with NULL where
    the request has none. A body that is no object and a price that can't be read are ``invalid``; an id that no entry
    has when the request arrives, an unreadable one included, is ``not_found``. Neither changes anything or uses an id.
    """
    checkpoint_root(requests.sparkSession)
    wanted = reduce(DataFrame.unionByName, [_read(requests, c) for c in ROUTES]).checkpoint()
    given = given_entries(roles, lookups)

    top = given.groupBy("catalogue").agg(F.max("id").alias("top"))
    new = allocate_ids(wanted.where("action = 'add' AND readable"), 0, name="nth", within=["catalogue"])
    new = new.join(top, "catalogue", "left").withColumn("id", F.greatest(F.coalesce("top", F.lit(0)), F.lit(0)) + F.col("nth"))
    entries = given.withColumn("since", F.lit(None).cast("bigint")).unionByName(
        new.select(*KEY, *CONTENT, F.lit(None).cast("int").alias("rank"), F.col("request_id").alias("since"))).checkpoint()

    named = wanted.where("action != 'add' AND readable").join(entries.select(*KEY, "since"), KEY).where(
        "since IS NULL OR since < request_id")
    ends = named.where("action = 'delete'").groupBy(*KEY).agg(F.min("request_id").alias("until"))
    effective = named.join(ends, KEY, "left").where("until IS NULL OR request_id <= until")
    edits = effective.where("action = 'update'").groupBy(*KEY).agg(
        F.max_by(F.struct(*CONTENT), "request_id").alias("edit"))

    lived = _with_ranks(entries.join(ends, KEY, "left"))
    left = lived.where("until IS NULL").join(edits, KEY, "left").select(
        *KEY, *[F.when(F.col("edit").isNotNull(), F.col(f"edit.{c}")).otherwise(F.col(c)).alias(c) for c in CONTENT], "rank").checkpoint()

    done = new.select("request_id", F.col("id").alias("new_id")).unionByName(
        effective.select("request_id", F.lit(None).cast("bigint").alias("new_id"))).withColumn("done", F.lit(True))
    outcomes = wanted.join(done, "request_id", "left").select(
        "request_id", F.when(~F.col("readable"), INVALID).when(F.col("done"), OK).otherwise(NOT_FOUND).alias("status"), "new_id")
    tables = {f"{c}s": left.where(F.col("catalogue") == c) for c in ROUTES}
    return ChangeResult(tables, outcomes)
