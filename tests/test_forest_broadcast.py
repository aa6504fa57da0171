import pickle

from loanloom.models.forest import ForestSettings, fit_forest
from loanloom.schemas import LABEL


def test_broadcast_size_is_under_ten_bytes_per_node(spark):
    df = spark.range(5000).selectExpr(
        "id",
        "array(sin(id), cos(3 * id), id % 61, id % 53) AS features",
        f"hash(id) & 1 AS {LABEL}",
    )
    forest = fit_forest(df, 4, ForestSettings(trees=2, max_depth=14, groves=1), ["id"])
    broadcast_bytes = sum(
        len(pickle.dumps(broadcast.value)) for broadcast in forest.packed
    )
    assert broadcast_bytes < 10 * forest.nodes.count()
