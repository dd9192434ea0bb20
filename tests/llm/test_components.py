"""Connected components of edge tables."""

from __future__ import annotations

import random

import pytest

from flightlens.llm.components import components


@pytest.mark.parametrize("coalesced", ["true", "false"])
def test_components_of_chains_in_one_or_many_tasks(spark, coalesced):
    # Made-up graph: three chains whose nodes are numbered at random, with repeated edges and loops.
    order = random.Random(3).sample(range(-300, 300), 600)
    chains = [order[:400], order[400:590], order[590:]]
    edges = [(a, b) for c in chains for a, b in zip(c, c[1:])] + [(order[0], order[1]), (order[5], order[5])]
    wanted = {n: min(c) for c in chains for n in c}
    setting, group = "spark.sql.adaptive.coalescePartitions.enabled", f"components-{coalesced}"
    before = spark.conf.get(setting)
    spark.conf.set(setting, coalesced)
    spark.sparkContext.setJobGroup(group, "components of chains")
    try:
        found = components(spark.createDataFrame(edges, "a long, b long"))
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        assert sorted(map(tuple, found.collect())) == sorted(wanted.items())
    finally:
        spark.conf.set(setting, before)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # A small graph is settled by one task, without a round of joins.
    assert coalesced == "false" or jobs <= 5
