"""Model machinery: fit, save/load, metrics, search bookkeeping and scoring."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from patrolgrid.plans.preparation import PrepRun


def test_threshold_uses_unrounded_probability(spark):
    df = spark.createDataFrame([(0.49996,), (0.5,)], "p double")
    r = df.select((F.col("p") >= 0.5).alias("pred"), F.bround("p", 4).alias("r")).collect()
    assert [x["pred"] for x in r] == [False, True] and r[0]["r"] == 0.5
