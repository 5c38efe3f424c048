"""Connected components of links."""

from spokehouse.operators.components import connected_components


def _found(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a long, b long"), lambda df: df.checkpoint()).collect()
    return {r["node"]: r["component"] for r in rows}


def test_a_long_chain_is_one_component(spark):
    # Every second link points backwards, and the ids are out of order.
    ids = [(i * 389) % 1000 for i in range(1000)]
    links = [(a, b) if i % 2 else (b, a) for i, (a, b) in enumerate(zip(ids, ids[1:]))]
    assert _found(spark, links) == dict.fromkeys(range(1000), 0)


def test_loops_nulls_repeats_and_no_links(spark):
    assert _found(spark, [(5, 5), (3, 4), (4, 3), (None, 3), (9, 4)]) == {5: 5, 3: 3, 4: 3, 9: 3}
    assert _found(spark, []) == {}
