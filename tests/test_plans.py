"""Physical plans: no cartesian products, no whole-table windows, one Python UDF, pruned scans."""

from __future__ import annotations

import re

import pytest

from canopy import jobs
from canopy.plans import star


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("job", ["fact_user_activities", "fact_plants_data", "owned_vs_planted",
                                 "activity_fanout_by_key", "attach_distinct_counts", "dim_watering_histories",
                                 "profile_all_tables", "duplicate_report_all_tables", "inner_fanout_join"])
def test_no_cartesian_or_row_udf(spark, sf0001, job):
    plan = executed(getattr(jobs, job)(spark, sf0001))
    for node in BANNED:
        assert node not in plan, (job, node)
    assert not re.search(r"Window \[.*\], \[\]", plan), "window over the whole table"


def test_only_entity_decoding_leaves_the_jvm(spark, sf0001):
    df = jobs.raw_plants(spark, sf0001)
    plan = jobs.staged_source_table(spark, sf0001, "plants")._jdf.queryExecution().executedPlan().toString()
    udfs = set(re.findall(r"ArrowEvalPython \[(\w+)\(", plan))
    assert udfs == {"decode"}
    assert df.count() > 0


def test_lookups_read_only_the_columns_they_use(spark, sf0001):
    s = jobs.stage(spark, sf0001, ["watering_histories", "users", "plants"])
    df = star.dim_watering_histories(s["watering_histories"], star.dim_users(s["users"]), s["plants"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<id:bigint,name:string>" in schemas
    assert all("password" not in s and "email" not in s for s in schemas)


def test_distinct_counts_are_scalar_subqueries(spark, sf0001):
    plan = executed(jobs.attach_distinct_counts(spark, sf0001))
    assert "Subquery" in plan
    assert "Window" not in plan
