"""Physical-plan checks: column pruning, map-side aggregation and where Python runs."""

from __future__ import annotations

from casebook.plans import content, profile, replies
from table_checks import tables_dir


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_profile_reports_never_read_the_text(spark):
    folder = tables_dir("sf0.01")
    for job in (
        profile.count_by_category,
        profile.length_stats,
        profile.category_length_stats,
        profile.longest_documents,
        profile.sample_rows,
        profile.length_histogram,
    ):
        plan = formatted(job(spark, folder))
        assert "extracted_text" not in plan, job.__name__


def test_role_summary_is_one_scan_and_one_partial_aggregate(spark):
    plan = physical(content.role_summary(spark, tables_dir("sf0.01")))
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan or "partial_avg" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_reports_use_a_per_partition_top_k(spark):
    plan = physical(profile.longest_documents(spark, tables_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_reply_reports_shuffle_no_reply_text(spark):
    plan = formatted(replies.reply_error_report(spark, tables_dir("sf0.01")))
    sections = [block for block in plan.split("\n\n") if block.lstrip().startswith("(")]
    exchanges = [block for block in sections if block.splitlines()[0].split(") ", 1)[-1].startswith("Exchange")]
    assert exchanges
    # Replies are checked before the first exchange; only short columns cross it.
    assert all("response_text" not in block for block in exchanges)


def test_audits_of_a_few_files_count_no_other_text(spark):
    for job in (content.score_override_audit, replies.redaction_signal_vs_assessment):
        plan = job(spark, tables_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
        lines = plan.splitlines()
        semi = next(i for i, line in enumerate(lines) if "Join LeftSemi" in line)
        # The plan lists parents first: the texts are filtered below the counting.
        assert any("computed_signal" in line for line in lines[:semi]) and not any("computed_signal" in line for line in lines[semi:]), job.__name__


def test_dictionary_presence_avoids_regular_expressions_for_literals(spark):
    plan = physical(content.entity_cooccurrence(spark, tables_dir("sf0.01")))
    assert "Contains" in plan
    assert plan.count("RLIKE") == 1
