import json
from pathlib import Path

import pytest
from coppice.queries import scoring
from coppice.queries.shared_sql import (
    ALIASES_CTE,
    FLOWERS_CTE,
    build_aliased_models_query,
    build_predictions_cte,
)
from coppice.sources.frames import read_table
from coppice.sources.tables import Table
from coppice.tasks import FLOWER
from tests.support import run_sql, collect_sorted_tuples


def test_preview_returns_production_model_predictions(spark, tiny):
    sql = f"""
        WITH RECURSIVE {FLOWERS_CTE}, {ALIASES_CTE},
        {build_predictions_cte("answers", FLOWER, "flowers", "sample_id", build_aliased_models_query(FLOWER, "production"))}
        SELECT sample_id, target, prediction, prediction = target
        FROM answers JOIN flowers ON row_id = sample_id
    """
    preview_rows = collect_sorted_tuples(scoring.preview_predictions(spark, tiny))
    assert [row[0] for row in preview_rows] == [1, 2, 3, 4, 5]
    assert len({row[1:] for row in preview_rows} & set(run_sql(sql, tiny)[1])) == 5
