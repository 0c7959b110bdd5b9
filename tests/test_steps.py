"""Single-step jobs against their SQL statements."""

from __future__ import annotations

import pytest

from tessera.plans import steps, steps_sql
from tests.conftest import assert_same_rows

JOBS = {
    "source_position": steps.source_position, "project_columns": steps.project_columns,
    "rename_columns": steps.rename_columns, "filter_equal_columns": steps.filter_equal_columns,
    "drop_nulls": steps.drop_nulls, "distinct_rows": steps.distinct_rows_step,
    "dedupe_keep_first": steps.dedupe_keep_first, "assign_surrogate_key": steps.assign_surrogate_key_step,
    "left_join_enrich": steps.left_join_enrich, "left_join_composite": steps.left_join_composite,
    "lookup_surrogate_key": steps.lookup_surrogate_key, "translate_values": steps.translate_values_step,
    "group_centroid": steps.group_centroid_step, "group_sum_max": steps.group_sum_max_step,
    "group_mean": steps.group_mean_step, "window_group_max": steps.window_group_max_step,
    "latest_per_key": steps.latest_per_key_step, "preview_rows": steps.preview_rows_step,
    "distribution_by_value": steps.distribution_by_value_step, "stack_columns": steps.stack_columns_step,
    "parse_timestamps": steps.parse_timestamps, "product_volume": steps.product_volume_step,
    "table_shape": steps.table_shape_step, "column_info": steps.column_info, "null_counts": steps.null_counts,
    "describe_numeric": steps.describe_numeric, "describe_categorical": steps.describe_categorical_step,
    "key_uniqueness": steps.key_uniqueness_step, "duplicate_key_count": steps.duplicate_key_count_step,
    "value_counts": steps.value_counts_step, "date_range": steps.date_range_step,
    "histogram": steps.histogram_step,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, data_dir, name):
    assert_same_rows(JOBS[name](spark, data_dir), steps_sql.STEPS_SQL[name], data_dir, rel=1e-7)
