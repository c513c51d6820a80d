"""Plan shape and order-independence of the core jobs."""

from pyspark.sql import functions as F

from compare import assert_same_rows
from staffcast.operators import analogs
from staffcast.plans.datamart import datamart_from
from staffcast.sources.tables import Inputs

KEY = ["date", "language", "media", "location", "level"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_datamart_and_analog_plans_stay_in_the_jvm(spark, sf):
    t = Inputs(spark, sf)
    dm = datamart_from(t)
    for df in (dm, analogs.analog_what_if(dm, t.analog_requests)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "SinglePartition" not in plan
        assert "ReadSchema" in plan


def test_scans_prune_columns_and_push_filters(spark, sf):
    plan = _plan(datamart_from(Inputs(spark, sf)))
    assert "struct<file:string,sheet:string,row:int,col:int,value:string>" in plan
    assert "GreaterThanOrEqual(row,4)" in plan


class _Shuffled(Inputs):
    """The same tables, read in another order and partitioning."""

    def __getattr__(self, table):
        df = super().__getattr__(table)
        return df.repartition(7).orderBy(F.rand(11))


def test_datamart_ignores_input_order(spark, sf):
    base = datamart_from(Inputs(spark, sf)).toPandas()
    shuffled = datamart_from(_Shuffled(spark, sf))
    assert_same_rows(shuffled, base, KEY, rel=1e-12, abs_=1e-12)


class _OneLanguage(Inputs):
    """Only the rows of one language (and its planner workbooks)."""

    def __init__(self, spark, root, language):
        super().__init__(spark, root)
        self._language = language

    def __getattr__(self, table):
        df = super().__getattr__(table)
        if table == "planner_cells":
            return df.where(F.upper(F.substring("file", 1, 3)) == self._language[:3])
        if "language" in df.columns:
            return df.where(F.upper(F.trim("language")) == self._language)
        return df


def test_one_language_equals_its_slice(spark, odd):
    full = datamart_from(Inputs(spark, odd))
    language = full.select("language").first()[0]
    alone = datamart_from(_OneLanguage(spark, odd, language))
    assert_same_rows(alone, full.where(F.col("language") == language).toPandas(), KEY, rel=1e-12, abs_=1e-12)
