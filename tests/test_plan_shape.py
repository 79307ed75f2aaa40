"""Physical plan of a rank step: one shuffle, no Python evaluation."""

from surfrank.operators.graph import link_graph
from surfrank.plans import engine
from surfrank.plans.ranking import pagerank

from .helpers import dump_of, page


def test_rank_step_has_one_exchange(spark, monkeypatch):
    plans = []
    original = engine.TableStore.save

    def save(self, df, name, by):
        if name.startswith("step2"):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original(self, df, name, by)

    monkeypatch.setattr(engine.TableStore, "save", save)
    lines = [page("A", "B", "C"), page("B", "C"), page("C", "A", "D")]
    pagerank(link_graph(dump_of(spark, lines)), 2)
    assert len(plans) == 1
    plan = plans[0]
    assert plan.count("Exchange") == 1
    assert "hashpartitioning(dst" in plan
    assert "EvalPython" not in plan and "CartesianProduct" not in plan
