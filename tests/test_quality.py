"""Quality jobs against their reference SQL."""

from __future__ import annotations

import pytest

from casebook.plans import quality as J
from table_checks import assert_same_rows, spark_rows, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name",
    [
        "missing_files_report",
        "unlisted_files_report",
        "validate_manifest",
        "ocr_queue",
        "extraction_outcomes_by_dataset",
        "document_table_checks",
    ],
)
def test_matches_reference_sql(spark, scale, name):
    job = getattr(J, name)
    sql = getattr(J, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, tables_dir(scale)), sql, scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_file_estimate_within_five_percent(spark, scale):
    from table_checks import duck_rows

    exact = dict(
        (d, (r, n))
        for d, r, n in duck_rows(
            "SELECT dataset_id, count(*), count(DISTINCT file_id) FROM extracted_docs GROUP BY dataset_id", scale
        )
    )
    for dataset_id, rows, estimate in spark_rows(J.approx_distinct_files_by_dataset(spark, tables_dir(scale))):
        r, n = exact[dataset_id]
        assert rows == r
        assert abs(estimate - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_length_quantiles_within_rank_tolerance(spark, scale):
    import math

    from table_checks import duck_rows
    from casebook.plans import sqlparts as S

    values = {}
    for cat, length in duck_rows(f"SELECT document_category, {S.length()} FROM extracted_docs", scale):
        if length is not None:
            values.setdefault(cat, []).append(length)
    for cat, docs, p50, p90, p99 in spark_rows(J.approx_length_quantiles(spark, tables_dir(scale))):
        vals = sorted(values.get(cat, []))
        assert docs == len(vals)
        if not vals:
            assert (p50, p90, p99) == (None, None, None)
            continue
        n = len(vals)
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            target = math.ceil(q * n)
            assert any(abs(i + 1 - target) <= 0.01 * n for i, x in enumerate(vals) if x == v)
