"""Test that scoring matches rows to shared models with a lookup, regardless of the number of keys."""

import re

from pyspark.sql import functions as F

from saletide.learning.means import fit_means
from saletide.learning.shared import score_shared
from saletide.learning.spec import LABEL_MEAN, ModelSpec

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_BYTES = 8000


def test_scoring_codegen_stays_under_jit_limit_with_many_keys(spark, configure, capsys):
    configure("spark.sql.adaptive.enabled", False)
    spec = ModelSpec("toy", ("id",), {"y": LABEL_MEAN})
    keys = ["name", "part"]
    df = spark.range(140).selectExpr(
        "id", "nullif(string(id % 10), '0') AS name", "id % 7 AS part", "id % 70 AS y"
    )
    scored_df = score_shared(
        df, fit_means(df.filter(F.col("y") < 64), keys, spec), keys, spec, ["y"]
    )
    scored_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < MAX_COMPILED_BYTES
    )
    assert sorted(map(tuple, scored_df.collect())) == sorted(
        2 * [(y, y) for y in range(64)]
    )
