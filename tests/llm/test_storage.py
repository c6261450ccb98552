import os

from factorlab.llm.storage import Workspace


def test_columns_that_are_used_up_leave_the_disk(spark):
    with Workspace(spark) as work:
        table = work.store(spark.range(5).selectExpr("id", "id * 2 AS twice"))
        rest = work.without(table, "twice")
        assert rest.columns == ["id"] and rest.count() == 5
        assert [name for name in os.listdir(work.root) if not name.startswith(".")] == ["2"]
    assert not os.path.exists(work.root)
