"""Every job compared with its reference SQL over the given tables, as row multisets."""

from __future__ import annotations

import os

import pytest

from canopy import jobs, reference_sql
from canopy.plans import star
from tests.compare import diff, duckdb_rows

PAIRS = sorted(
    (name[:-4].lower(), name) for name in dir(reference_sql)
    if name.endswith("_SQL") and hasattr(jobs, name[:-4].lower())
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    if not os.path.isdir(folder):
        folder = f"{os.path.dirname(data_dir)}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


@pytest.mark.parametrize("query,constant", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, tables, query, constant):
    df = getattr(jobs, query)(spark, tables)
    names, expected = duckdb_rows(tables, getattr(reference_sql, constant))
    assert df.columns == names
    assert diff([tuple(r) for r in df.collect()], expected) == ""


def test_facts_with_hot_keys_split_match_reference_sql(spark, sf001):
    """A tiny per-task budget makes most keys hot, so the split path builds the whole fact."""
    my_plants, plantings, waterings = jobs.activity_dims(spark, sf001)
    fact = star.fact_user_activities(my_plants, plantings, waterings, pairs_per_task=25)
    _, expected = duckdb_rows(sf001, reference_sql.FACT_USER_ACTIVITIES_SQL)
    assert diff([tuple(r) for r in fact.collect()], expected) == ""

    s = jobs.stage(spark, sf001, jobs.PLANT_SOURCES)
    plants = star.dim_plants(s["plants"], s["plant_categories"])
    instructions = star.plant_instructions_with_sections(s["plant_instructions"], s["plant_instruction_categories"])
    fact = star.fact_plants_data(plants, s["plant_reminders"], s["plant_faqs"], instructions,
                                 s["plant_characteristics"], pairs_per_task=2)
    _, expected = duckdb_rows(sf001, reference_sql.FACT_PLANTS_DATA_SQL)
    assert diff([tuple(r) for r in fact.collect()], expected) == ""
