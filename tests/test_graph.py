"""Connected components of graphs with long paths."""

from tessera.functions import graph


def test_long_paths_take_few_rounds_and_no_broadcast(spark, monkeypatch):
    """Two paths, of 400 and 100 nodes, whose numbers are in no order along them."""
    written, save = [], graph.saved

    def saved(session, df, purpose):
        written.append((purpose, df))
        return save(session, df, purpose)

    monkeypatch.setattr(graph, "saved", saved)
    edges = spark.range(499).where("id != 399").selectExpr("id * 211 % 503 AS src", "(id + 1) * 211 % 503 AS dst")
    got = graph.component_labels(spark, edges, large=True)
    paths = [[i * 211 % 503 for i in part] for part in (range(400), range(400, 500))]
    assert {r.node: r.component for r in got.collect()} == {node: min(path) for path in paths for node in path}
    assert [purpose for purpose, _ in written].count("labels") <= 14
    last = written[-1][1]
    last.collect()
    assert "BroadcastExchange" not in last._jdf.queryExecution().executedPlan().toString()
