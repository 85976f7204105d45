"""Forests grown in tasks: made-up rows with a known rule, small and large nodes, missing and no rows."""

import pytest

from courtline.operators import grown_forest as G
from courtline.operators.models import LeagueModel, fit_league_model


@pytest.fixture(scope="module")
def rows(spark):
    """Result is 1 where a exceeds b; c says nothing and is missing in places."""
    return G.kept_table(spark.range(3000).selectExpr("id AS ID", "CAST(id * 37 % 101 AS double) AS a", "CAST(id * 53 % 97 AS double) AS b",
                                                     "CAST(nullif(id % 7, 3) AS double) AS c", "CAST(id * 37 % 101 > id * 53 % 97 AS int) AS Result"), "made-up")


def share_right(forest, rows):
    found = forest.chances(rows, "Pred").collect()
    assert len(found) == rows.count() and all(0 <= r.Pred <= 1 for r in found)
    return sum((r.Pred > 0.5) == r.Result for r in found) / len(found)


def test_nodes_with_many_rows_are_split_by_all_tasks(spark, rows, monkeypatch):
    fit = lambda: G.fit_forest(rows, ["a", "b", "c"], 3000, num_trees=10, min_instances=5)
    in_one_task = fit()
    monkeypatch.setattr(G, "BRANCH_ROWS", 400)
    monkeypatch.setattr(G, "BLOCK_CELLS", 300)
    in_many = fit()
    size = lambda forest: forest.trees.selectExpr("sum(size(Child))").first()[0]
    assert in_one_task.trees.count() == in_many.trees.count() == 10
    assert size(in_many) == pytest.approx(size(in_one_task), rel=0.2)
    for forest in (in_one_task, in_many):
        assert share_right(forest, rows) > 0.95
        used = forest.importances()
        assert sum(used) == pytest.approx(1) and used[2] < 0.1 < min(used[:2])


def test_model_keeps_its_nodes_in_files(spark, rows, scratch):
    model = fit_league_model(rows, "M", "random_forest", ["a", "b", "c"], num_trees=5)
    assert model.pipeline is None and model.forest.trees.inputFiles()
    model.save(spark, scratch)
    first, again = ({r.ID: r.Pred for r in m.score(rows).collect()} for m in (model, LeagueModel.load(spark, scratch)))
    assert first == again and len(first) == 3000
    assert model.score(rows.limit(0)).count() == 0


def test_tree_ends_keep_enough_rows():
    import numpy as np
    rng = np.random.default_rng(1)
    ranges = rng.integers(0, 32, (500, 3)).astype(np.uint8)
    counts = np.stack([ranges[:, 0] < 16, ranges[:, 0] >= 16]).astype(int)
    nodes = G.grow_branch(ranges, counts, rng, 20, 30)
    ends = G.node_reached((nodes["Feature"], nodes["Cut"], nodes["Child"]), ranges)
    sizes = np.bincount(ends)
    assert sizes.sum() == 500 and sizes[sizes > 0].min() >= 20 and (nodes["Child"][np.unique(ends)] == 0).all()
    assert np.allclose([counts[1][ends == e].mean() for e in np.unique(ends)], nodes["Chance"][np.unique(ends)])
