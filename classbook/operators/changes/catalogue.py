"""Changes to the global catalogues: skills, membership plans and roles."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classbook.functions import payload as P
from classbook.operators.changes.base import (ChangeResult, INVALID, accepted, insert, with_status, outcomes,
                                              with_new_ids)
from classbook.operators.ordering import max_id
from classbook.schemas import PLAN_DDL, ROLE_DDL, ROLE_NAMES, ROLE_ORDER, SKILL_DDL


def empty_skills(spark: SparkSession) -> DataFrame:
    """An empty skill catalogue."""
    return spark.createDataFrame([], SKILL_DDL)


def starting_plans(spark: SparkSession, count: int = 12) -> DataFrame:
    """The plan catalogue with plans 1..count (descriptions and prices unknown)."""
    return spark.createDataFrame([(i, None, None) for i in range(1, count + 1)], PLAN_DDL)


def starting_roles(spark: SparkSession) -> DataFrame:
    """The six fixed roles with their initial display order."""
    rows = [(rid, name, None, ROLE_ORDER[rid]) for rid, name in sorted(ROLE_NAMES.items())]
    return spark.createDataFrame(rows, ROLE_DDL)


def add_skills(skills: DataFrame, requests: DataFrame) -> ChangeResult:
    """Append requested skills with new ids; every JSON-object body is accepted, no duplicate check."""
    j = with_status(requests)
    ok = with_new_ids(accepted(j), skills, "skillId")
    v = F.col("v")
    rows = ok.select(F.col("new_id").alias("skillId"), P.as_js_string(v, "skillName").alias("skillName"),
                     P.as_js_string(v, "skillDescription").alias("skillDescription"))
    return ChangeResult({"skills": insert(skills, rows)}, outcomes(j, ok))


def add_plans(plans: DataFrame, requests: DataFrame) -> ChangeResult:
    """Append plans; the price must be a JSON number or decimal text and is rounded to cents."""
    v = F.col("v")
    j = with_status(requests.withColumn("_cost", P.decimal_money(v, "planCost")),
               (F.col("_cost").isNull(), INVALID))
    ok = with_new_ids(accepted(j), plans, "planId")
    rows = ok.select(F.col("new_id").alias("planId"), P.as_js_string(v, "planDescription").alias("planDescription"),
                     F.col("_cost").alias("planCost"))
    return ChangeResult({"plans": insert(plans, rows)}, outcomes(j, ok))


def append_roles(roles: DataFrame, requests: DataFrame) -> ChangeResult:
    """New roles go last: new ids and ranks continue from the largest existing ones (rank 1 when empty)."""
    j = with_status(requests)
    ok = with_new_ids(accepted(j), roles, "roleId")
    top_rank = max_id(roles, "roleOrderId")
    top_id = max_id(roles, "roleId")
    v = F.col("v")
    rows = ok.select(F.col("new_id").alias("roleId"), P.as_js_string(v, "roleName").alias("roleName"),
                     P.as_js_string(v, "roleDescription").alias("roleDescription"),
                     (F.lit(top_rank) + F.col("new_id") - F.lit(top_id)).cast("int").alias("roleOrderId"))
    return ChangeResult({"roles": insert(roles, rows)}, outcomes(j, ok))


def is_role_move(v) -> Column:
    """True for a reorder body with integer roleId and roleOrderId."""
    integers = (P.kind_of(P.field(v, "roleId")) == "BIGINT") & (P.kind_of(P.field(v, "roleOrderId")) == "BIGINT")
    return F.coalesce(integers, F.lit(False))


def role_moves(requests: DataFrame) -> DataFrame:
    """Reorder requests as moves (roleId, new_rank, seq); bodies without integer roleId and roleOrderId are skipped."""
    v = F.col("v")
    return requests.where(F.col("is_object") & is_role_move(v)).select(
        P.as_id(v, "roleId").alias("roleId"), P.as_id(v, "roleOrderId").alias("new_rank"),
        F.col("request_id").alias("seq"))


def move_rank(ranked: DataFrame, moves: DataFrame, key: str = "roleId", rank: str = "roleOrderId",
              partition_by: list[str] | None = None) -> DataFrame:
    """Apply one move per list: the row ``key`` goes from its rank ``old`` to ``new``.

    Ranks in (old, new] drop by one and ranks in [new, old) rise by one; gaps
    stay. ``moves`` has (partition_by..., key, new_rank) with at most one move
    per list. Moves do not commute, so a sequence needs one call per step.
    """
    parts = list(partition_by or [])
    if not parts:
        ranked = ranked.withColumn("_list", F.lit(0))
        moves = moves.withColumn("_list", F.lit(0))
        parts = ["_list"]
    m = moves.select(*parts, F.col(key).alias("_mk"), F.col("new_rank").alias("_new"))
    current = ranked.select(*parts, F.col(key).alias("_mk"), F.col(rank).alias("_old"))
    m = m.join(current, parts + ["_mk"])
    j = ranked.join(m, parts, "left")
    r, old, new = F.col(rank), F.col("_old"), F.col("_new")
    moved = (F.when(old.isNull(), r)
             .when(F.col(key) == F.col("_mk"), new)
             .when((old < new) & (r > old) & (r <= new), r - 1)
             .when((new < old) & (r >= new) & (r < old), r + 1)
             .otherwise(r))
    return j.select(*[moved.cast(ranked.schema[rank].dataType).alias(c) if c == rank else F.col(c)
                      for c in ranked.columns if c != "_list" or partition_by])


def _replay_moves():
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        items = pdf[pdf["_kind"] == "item"]
        ranks = dict(zip(items["_id"].tolist(), items["_rank"].tolist()))
        moves = pdf[pdf["_kind"] == "move"].sort_values("_seq")
        for rid, new in zip(moves["_id"].tolist(), moves["_rank"].tolist()):
            if rid not in ranks or pd.isna(new):
                continue
            old = ranks[rid]
            new = int(new)
            for other, r in ranks.items():
                if r is None or pd.isna(r) or old is None or pd.isna(old):
                    continue
                if old < new and old < r <= new:
                    ranks[other] = r - 1
                elif new < old and new <= r < old:
                    ranks[other] = r + 1
            ranks[rid] = new
        out = pd.DataFrame({"_list": pdf["_list"].iloc[0], "_id": list(ranks), "_rank": list(ranks.values())})
        return out.astype({"_id": "int64", "_rank": "Int64"})
    return run


def move_rank_sequence(ranked: DataFrame, moves: DataFrame, key: str = "roleId", rank: str = "roleOrderId",
                       list_key: str | None = None) -> DataFrame:
    """Apply many moves in ``seq`` order, each on the ranks left by the ones before.

    Moves of one list cannot be reordered or merged, so each list's moves are
    replayed in order inside one grouped task together with that list's
    members; lists are independent and run in parallel. ``moves`` has
    (list_key, key, new_rank, seq); an unknown key changes nothing.
    """
    lk = F.col(list_key) if list_key else F.lit(0)
    items = ranked.select(lk.cast("bigint").alias("_list"), F.lit("item").alias("_kind"),
                          F.col(key).cast("bigint").alias("_id"), F.col(rank).cast("bigint").alias("_rank"),
                          F.lit(None).cast("bigint").alias("_seq"))
    mv = moves.select(lk.cast("bigint").alias("_list"), F.lit("move").alias("_kind"),
                      F.col(key).cast("bigint").alias("_id"), F.col("new_rank").cast("bigint").alias("_rank"),
                      F.col("seq").cast("bigint").alias("_seq"))
    final = items.unionByName(mv).groupBy("_list").applyInPandas(
        _replay_moves(), "_list BIGINT, _id BIGINT, _rank BIGINT")
    out = ranked.withColumn("_list", lk.cast("bigint")).join(
        final.withColumnRenamed("_id", key).withColumnRenamed("_rank", "_final"), ["_list", key])
    return out.select(*[F.col("_final").cast(ranked.schema[rank].dataType).alias(c) if c == rank else F.col(c)
                        for c in ranked.columns])
