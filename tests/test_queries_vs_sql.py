"""Each statement job against its DuckDB restatement over the same tables.

The odd tables carry nulls, re-sent lines, same-day statements, late rows,
bad codes and non-finite readings; sf0.01 is the plain sample.
"""

import pytest

from helpers import duck
from panelwise.plans import history, training

QUANTIZED_STD = {"std": 1}


def test_assemble_blocks_agrees_with_blocks(spark, odd):
    got = history.assemble_blocks(spark, odd).toPandas()
    num = duck(history.NUMERIC_HISTORY_SUMMARY_SQL, odd)
    rk = duck(history.ENTITY_RANK_LAST_SQL, odd)
    m = got.merge(num, on=["customer_ID", "column"]).merge(rk, on=["customer_ID", "column"])
    assert len(got) == len(num) == len(m)
    assert (m["num_mean"] - m["mean"]).abs().max() == 0
    assert ((m["rank_last_x"] - m["rank_last_y"]).abs().fillna(0) < 1e-12).all()
    assert not got.duplicated(["customer_ID", "column"]).any()


def test_customer_features_hold_every_block(spark, odd):
    got = training.block_features_long(spark, odd).toPandas()
    assert not got.duplicated(["customer_ID", "feature"]).any()
    names = set(got["feature"])
    assert {"P_2_mean", "diff_P_2_last", "rank_P_2_last", "last3_P_2_mean", "last3_diff_P_2_mean", "last6_P_2_mean",
            "ym_rank_P_2_mean", "D_63_last", "B_30_nunique", "last3_B_30_nunique"} <= names
    assert any(n.startswith("oneHot_D_63_") for n in names) and any(n.startswith("last3_oneHot_D_63_") for n in names)
    for sql, stat in ((history.NUMERIC_HISTORY_SUMMARY_SQL, "mean"), (history.CATEGORICAL_SUMMARY_SQL, "nunique")):
        block = duck(sql, odd)
        block["feature"] = block["column"] + "_" + stat
        both = block.merge(got, on=["customer_ID", "feature"])
        assert len(both) == len(block)
        assert (both[stat].astype(float).fillna(-7) == both["value"].fillna(-7)).all()
