"""Laws of the jobs whose results no SQL can state, checked on the input tables."""

import numpy as np
import pytest

from factorlab.plans import clustering


def _vectors(df, key="id"):
    return {r[key]: np.array(r["features"]) for r in df.collect()}


def test_assign_one_checks_the_vector_width(spark, sf0001):
    r = clustering.assign_one(spark, sf0001).first()
    assert r["model_name"] == "pts" and r["sq_dist"] >= 0
    with pytest.raises(ValueError):
        clustering.assign_one(spark, sf0001, vector=[0.0, 1.0, 2.0])
