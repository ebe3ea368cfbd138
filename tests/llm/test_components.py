"""Connected components: right for any partitioning, and few files for few links."""

import pytest

from plandesk.llm import components

COALESCE = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.mark.parametrize("links,most", [(5_000, 9), (10, 16)])
def test_few_links_stay_in_few_partitions(spark, monkeypatch, links, most):
    monkeypatch.setattr(components, "LINKS", links)
    before = spark.conf.get(COALESCE)
    spark.conf.set(COALESCE, "false")
    try:
        chains = [(i, i + 3) for i in range(30)]
        found = components.components(spark.createDataFrame(chains, "a long, b long"))
        assert found.rdd.getNumPartitions() <= most
        assert {(r.node, r.component) for r in found.collect()} == {(i, i % 3) for i in range(33)}
    finally:
        spark.conf.set(COALESCE, before)
