import os

import pytest
from pyspark.sql import functions as F
from contrail.plans import baselines as B
from tests.oracle import assert_same

CASES = {
    "route_history_auc": (B.run_route_history_auc, B.ROUTE_HISTORY_AUC_SQL),
    "rule_confusion_matrix": (B.run_rule_confusion_matrix, B.RULE_CONFUSION_MATRIX_SQL),
    "rule_classification_metrics": (B.run_rule_classification_metrics, B.RULE_CLASSIFICATION_METRICS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_baseline_matches_sql(spark, data_dir, name, folder):
    run, sql = CASES[name]
    base = os.path.join(data_dir, folder)
    assert assert_same(run(spark, base), sql, base) > 0
