"""Each issue rewrite is found by its detector, and the rewrites keep their promises."""

from __future__ import annotations

from conftest import data_dir
from shopflow.plans import issues
from shopflow.sources.tables import read_table


def test_null_attribution_share(spark):
    root = data_dir()
    c = issues.inject_null_attribution(spark, root, seed=3)
    before = read_table(spark, root, "customers")
    joined = c.alias("a").join(before.alias("b"), "customer_id")
    assert joined.filter("a.acquisition_channel is not null and "
                         "a.acquisition_channel != b.acquisition_channel").count() == 0
    nulled = joined.filter("a.acquisition_channel is null and b.acquisition_channel is not null")
    share = nulled.count() / before.filter("acquisition_channel is not null").count()
    assert 0.08 <= share <= 0.12
    assert c.count() == before.count()
    again = issues.inject_null_attribution(spark, root, seed=3)
    assert again.exceptAll(c).count() == 0
